"""tapewatch: securities-market surveillance on Spark.

Parses caret-pipe delimited trade and quote feeds, narrows them to watched
accounts and securities, raises tiered alerts on large traded amounts and on
price swings with bursts of turnover over sliding windows, tracks trailing buy
and sell amounts, archives raw topics resumably and delivers alerts to files,
SQL tables and JDBC databases.  Batch jobs use DataFrames and Spark SQL;
continuous jobs use Structured Streaming.
"""

__version__ = "0.1.0"
