"""Column expressions for names, clock times, modes, coordinates and CSV text.

All of them run inside the JVM.
"""
