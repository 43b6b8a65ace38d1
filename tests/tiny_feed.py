"""A synthetic test feed, small enough to compute expected results by hand."""

from __future__ import annotations

from pathlib import Path

FEED_FILES = {
    "routes": """route_id,route_short_name,route_type,route_desc
R1,1,0,Alsó tér / Dűlő út
R2,9,3,"Cövek híd, Fő tér"
R3,9,3,"Fő tér ""pótló"" járat"
007,M2,1,Metró
R5,83,11,Gát / Jég
R6,901,3,Liget körjárat
""",
    "trips": """route_id,trip_id,service_id,trip_headsign,direction_id
R1,T9,WK,Cövek híd,0
R1,T1,WK,Dűlő út,0
R1,T2,WE,Dűlő út,0
R1,T3,WK,Alsó tér,1
R2,T4,WK,Fő tér,0
R3,T5,WK,Fő tér,0
007,T6,WK,Cövek híd,0
R5,T7,WK,Hárs,0
R5,T8,WK,Jég,0
R6,TN,WK,Liget,0
""",
    "stops": """stop_id,stop_name
A1,Alsó tér
A2," Alsó tér "
B1,Bükk utca
C1,Cövek híd
C2,COVEK HID
D1,Dűlő út
E1,Erdő sor
F1,Fő tér
G1,Gát
H1,Hárs
J1,Jég
L1,Liget
M1,Malom
Z1,Øster Łąka
""",
    "stop_times": """trip_id,stop_id,departure_time,stop_sequence
T9,C1,07:40:00,10
T9,A1,07:30:00,1
T9,B1,07:35:00,2
T1,A1,08:00:00,1
T1,B1,08:05:00,2
T1,C1,08:10:00,10
T1,D1,08:15:00,11
T2,A1,08:00:00,1
T2,B1,08:05:00,2
T2,C1,08:10:00,10
T2,D1,08:15:00,11
T3,D1,09:00:00,1
T3,C1,09:05:00,2
T3,B1,09:10:00,3
T3,A2,09:15:00,4
T4,C2,06:00:00,0
T4,E1,06:05:00,1
T4,F1,06:10:00,2
T5,C2,08:20:00,0
T5,F1,08:30:00,1
T6,A2,14:00:00,1
T6,C2,14:04:00,2
T7,G1,10:00:00,1
T7,H1,10:05:00,2
T8,H1,10:10:00,1
T8,J1,10:15:00,2
TN,L1,23:50:00,1
TN,M1,24:05:00,2
TN,L1,25:10:00,3
""",
}


def write(folder: Path, **overrides: str | None) -> Path:
    """Write the feed to ``folder``. Overrides replace or add files; None omits a file."""
    for name, text in (FEED_FILES | overrides).items():
        if text is not None:
            (folder / f"{name}.txt").write_bytes(text.encode())
    return folder
