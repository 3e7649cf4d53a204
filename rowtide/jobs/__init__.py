"""Built-in jobs for the customer, production-line and event-capture datasets.

Each job is a function that takes a session, a data directory and keyword-only options,
and returns a DataFrame. Use `python -m rowtide` to run a job by name.
"""
