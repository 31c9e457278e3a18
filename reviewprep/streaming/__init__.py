"""Streaming jobs that process data as it arrives.

Each job needs a dedicated folder for its checkpoint and tables. Recreating a job on the same folder
resumes it without losing or duplicating rows. Results do not depend on arrival order or
micro-batch boundaries.
"""
