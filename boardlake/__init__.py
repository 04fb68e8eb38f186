"""boardlake: a Spark-native engine for discussion-board crawl archives.

Captured web pages go in; typed posts with nested comments, listing entries,
reject tables and day-partitioned stores come out, together with the search
and analytics queries that run over them.  Every job is a DataFrame plan.
"""
