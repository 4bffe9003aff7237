"""Command line: ``python -m mergewatch <command> ...`` (or ``spark-submit``).

Commands
  report     landed crawl tables -> filtered compliance report (Parquet)
  transform  folder of repository JSON documents -> filtered report (Parquet)
  extract    stored API responses -> one JSON document per repository

The filter options are those of the report: ``--start_date``/``--end_date``
(``YYYY-MM-DD``, UTC days, both inclusive), ``--author``, ``--repo`` and the
flags ``--passed_CR``, ``--PR_merged``, ``--passed_checks``, ``--is_compliant``.
"""

from __future__ import annotations

import argparse

from mergewatch import jobs
from mergewatch.session import build_session


def _filter_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--org", help="organisation, as requested in the crawl")
    parser.add_argument("--start_date", help="merged on or after this UTC day (YYYY-MM-DD)")
    parser.add_argument("--end_date", help="merged on or before this UTC day (YYYY-MM-DD)")
    parser.add_argument("--passed_CR", action="store_true", help="only PRs that passed code review")
    parser.add_argument("--PR_merged", action="store_true", help="only PRs with a merge time")
    parser.add_argument("--author", help="author login, matched ignoring case")
    parser.add_argument("--repo", help="text the repository name contains, ignoring case")
    parser.add_argument("--passed_checks", action="store_true", help="only PRs whose checks passed")
    parser.add_argument("--is_compliant", action="store_true", help="only compliant PRs")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")


def _options(args: argparse.Namespace) -> dict:
    keys = ("start_date", "end_date", "passed_CR", "PR_merged", "author", "repo", "passed_checks", "is_compliant")
    return {k: getattr(args, k) for k in keys}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mergewatch", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser("report", help="compliance report from landed crawl tables")
    report.add_argument("--tables", required=True, help="folder of <table>.parquet datasets")
    report.add_argument("--output", required=True, help="Parquet path to replace")
    _filter_options(report)

    transform = commands.add_parser("transform", help="compliance report from JSON documents")
    transform.add_argument("--documents", required=True, help="root of org=<org>/repo=<repo> folders")
    transform.add_argument("--output", required=True, help="Parquet path to replace")
    transform.add_argument("--plain_files", action="store_true", help="documents are <org>/<repo>.json files")
    transform.add_argument("--strict", action="store_true", help="fail on a malformed document")
    transform.add_argument("--quarantine", help="Parquet path for elements lacking an id, repository or merge time")
    _filter_options(transform)

    extract_cmd = commands.add_parser("extract", help="JSON documents from stored API responses")
    extract_cmd.add_argument("--tables", required=True, help="folder holding api_responses.parquet")
    extract_cmd.add_argument("--documents", required=True, help="root of the document folders")
    extract_cmd.add_argument("--failures", required=True, help="Parquet path for failed requests")
    extract_cmd.add_argument("--org", help="only this organisation, as requested in the crawl")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "report":
        jobs.run_compliance_report(
            spark, args.tables, args.output, org=args.org, show_rows=args.show, **_options(args)
        )
    elif args.command == "transform":
        jobs.run_document_report(
            spark,
            args.documents,
            args.output,
            org=args.org,
            show_rows=args.show,
            strict=args.strict,
            quarantine_path=args.quarantine,
            plain_files=args.plain_files,
            **_options(args),
        )
    else:
        jobs.extract_org_documents(spark, args.tables, args.documents, args.failures, args.org)


if __name__ == "__main__":
    main()
