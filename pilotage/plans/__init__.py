"""Jobs: each takes a session and the folder of raw feeds and returns the job's result frame.

Jobs that own a table write it under the session's output folder (see ``pilotage.session``).
"""
