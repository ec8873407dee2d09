"""Job entry points. Each takes a SparkSession and a source and returns a DataFrame.

Jobs that write their own files also take an `output` directory. If it is omitted, they write to a new
scratch directory, which is useful for trial runs. Rerunning a job with the same directory overwrites
its reports and resumes its streams.
"""
