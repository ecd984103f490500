"""The batch jobs and reports, by subject.

Each takes a session and the folder of input tables and returns a DataFrame. Those that publish
tables also take ``output_dir``; without it they write to a scratch location, as a trial run.
"""
