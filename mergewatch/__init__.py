"""mergewatch: pull-request compliance analytics on Spark.

For every merged pull request of an organisation's repositories: was it
approved, and did its head commit's status checks pass? The package turns
what a crawler of the code-hosting API lands (repositories, PR listings,
reviews, review fetches, commit statuses, raw API pages, per-repository
documents) into a filtered compliance report and its summaries, as lazy
Spark DataFrame plans.

Start with ``mergewatch.jobs`` (one function per job) or the command line,
``python -m mergewatch --help``.
"""

__version__ = "0.1.0"
