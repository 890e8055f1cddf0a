"""Jobs: each takes a session and the folder holding the input tables and
returns the job's result as a DataFrame. Jobs that store tables write them
under the session's checkpoint folder and return what they read back."""
