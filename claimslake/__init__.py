"""Health-insurance analytics on Apache Spark.

The package turns the raw batch exports of an insurer (agents, plans, subscribers,
customers, policies, payments, providers, claims, reimbursements, rejections) and a
wearable-activity stream into cleaned silver tables, quality reports, provider, agent,
customer and activity fact tables, and answers to business questions.

Layout:

* ``sources``   - reading delivered tables, CSV exports and zip archives; storing tables.
* ``functions`` - column expressions (name normalisation, sentinels, phones, emails, money).
* ``operators`` - reusable DataFrame operators (deduplication, quality rules, ranking).
* ``plans``     - the silver, gold, report, insight, profiling and refresh queries.
* ``streaming`` - the incremental activity stream and its rollups.
* ``jobs``      - one entry per query taking ``(spark, source_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
