"""Pipeline that converts raw documents into packed training sequences.

Drops toxic, near-duplicate and benchmark-contaminated documents, masks PII, then tokenizes and
packs the remaining documents. Run it as
``spark-submit corpus_pipeline.py SOURCE OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cashloom import build_session
from cashloom.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("personal_data", stages.mask_personal),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the ``documents`` table in ``sf_dir`` and return its packed chunks."""
    return stages.run_stages(spark, sf_dir, STAGES)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("source", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--keep", help="folder for each stage's result, from which a rerun resumes"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if args.keep:
        results = stages.resume_stages(spark, args.source, STAGES, args.keep)
        for name, df in results.items():
            print(f"{name}: {df.count()} rows")
        *_, packed_df = results.values()
    else:
        packed_df = run(spark, args.source)
    packed_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
