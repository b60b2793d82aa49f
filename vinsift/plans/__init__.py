"""Jobs: each takes a session and an input folder and returns a DataFrame.

Jobs that must leave outputs behind (validated tables, training labels, run
history, models) write them under the session's workspace folder.
"""
