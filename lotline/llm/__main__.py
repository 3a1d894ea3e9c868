"""Run a corpus query on a directory of tables and publish the result as Parquet."""

import argparse
from collections.abc import Sequence

from lotline.llm import queries
from lotline.session import get_session
from lotline.sources.versions import VersionedFolder

QUERIES = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.near_duplicate_classes,
    queries.document_languages,
    queries.page_texts,
    queries.token_digests,
    queries.document_licenses,
    queries.benchmark_contamination,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and print its output path."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="python -m lotline.llm", description=__doc__)
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument("--input", required=True, metavar="PATH")
    parser.add_argument("--output", required=True, metavar="PATH")
    args = parser.parse_args(argv)

    spark = get_session()
    result_df = queries_by_name[args.query](spark, args.input)
    print(
        VersionedFolder(spark, f"{args.output}/{args.query}").replace(
            result_df.write.parquet
        )
    )


if __name__ == "__main__":
    main()
