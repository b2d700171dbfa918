"""podium: medal standings and judge-event analytics on Spark.

Two families of jobs share one set of DataFrame operators:

* medal analytics over athlete entries, medal awards and a coach roster
  (best athlete per sport, top coaches per country, standings);
* coding-judge analytics over a submission log and the three topics it is
  routed to (language usage, category difficulty, competition leaderboards,
  contributor upvotes and user ratings), in batch and as Structured Streaming
  jobs.

Every operator is a ``DataFrame -> DataFrame`` function; jobs that read a
folder of tables take ``(spark, tables_dir)``.
"""

__all__ = ["rules", "schemas"]
