"""Turn raw documents into packed training sequences: `spark-submit corpus_pipeline.py CORPUS OUTPUT`."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfstream.llm import stages
from shelfstream.llm.tables import read_corpus
from shelfstream.scratch import new_scratch_path, short_lived_scratch
from shelfstream.session import build_session
from shelfstream.sources.files import Location

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_repeated_lines),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in a corpus directory, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with short_lived_scratch(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_path)
        if previous_output:
            previous_output.delete()
        docs = spark.read.schema(result.schema).parquet(stage_path)
        previous_output = Location(spark, stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with short_lived_scratch(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
