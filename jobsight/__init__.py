"""jobsight: a Spark-native job-postings analytics engine.

The library turns weekly job-search scrapes into curated tables and reports:

* ``sources``   read and write the raw history, landed search pages, CSV, JDBC
                and a partitioned search-API source;
* ``functions`` column expressions (Unicode strip, letter-run title case,
                ISO-8601 parsing, whole-word term matching, work type);
* ``operators`` DataFrame -> DataFrame building blocks (clean, dedup, skill
                tagging, counting, profiling, history, similarity, clusters);
* ``plans``     the analyses, report datasets and batch pipeline, each a
                function of a SparkSession and a data folder;
* ``streaming`` incremental refresh and streaming jobs on Structured Streaming.
"""

__version__ = "0.1.0"
