"""Ready-made queries: functions of a session and the folder that holds the input tables.

Each one chooses the tables to read, the parts of the XML to parse and the operators to apply. The
operators' own docstrings say what the rows mean.
"""
