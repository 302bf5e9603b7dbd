"""Jobs: each reads the meter tables from a folder and returns the DataFrame of one report.

``fleet`` holds the whole-table analyses, ``windows`` the jobs that look back
seven days from a run or request time, and ``exports`` the command-line path
over a text export.
"""
