"""``python -m tallyworks.llm <plan> <dataset folder> <output>`` runs one operator over a corpus."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyworks.llm import plans
from tallyworks.session import build_session
from tallyworks.sources.filesystem import require_path_absent

PLANS = (
    plans.quality_verdicts,
    plans.deduplicated_lines,
    plans.packed_pieces,
    plans.training_sequences,
    plans.source_mix,
    plans.balanced_corpus,
    plans.quality_scores,
    plans.borrowed_passages,
    plans.toxicity_scores,
    plans.language_model_scores,
    plans.near_duplicate_classes,
    plans.license_labels,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallyworks.llm",
        description="Run a corpus operator over a dataset folder.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="folder with documents.parquet and, for some plans, labels.parquet",
        )
        subparser.add_argument("output", help="new Parquet table")
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyworks {args.plan.__name__}"
    )
    require_path_absent(spark, args.output)
    args.plan(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
