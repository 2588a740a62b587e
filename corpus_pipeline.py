"""Turn raw documents into deduplicated, decontaminated token sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage's output is written as Parquet and read back as the input to the next stage. Rerunning with
the same output folder resumes the job after the last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripmart import files
from tripmart.llm import stages
from tripmart.llm.queries import read_table
from tripmart.llm.resources import releasing_shuffles
from tripmart.runtime import create_spark_session, get_checkpoint_dir

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("simhash_near_dedup", stages.keep_one_of_near_duplicates),
    ("suffix_array_dedup", stages.cut_repeated_strings),
    ("decontamination", stages.drop_contaminated),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Output defaults to a session-scoped temporary folder."""
    output_dir = output_dir or files.create_session_temp_folder(
        spark, get_checkpoint_dir(spark)
    )
    docs_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        # Each attempt writes to a unique folder, so partial output from an interrupted run is never read or deleted.
        if not files.find(spark, output_dir, f"{name}/*/_SUCCESS"):
            with releasing_shuffles(spark):
                stage(spark, docs_df, sf_dir).write.parquet(
                    f"{output_dir}/{name}/{files.generate_unique_name()}"
                )
        completed_path = files.find(spark, output_dir, f"{name}/*/_SUCCESS")[
            0
        ].removesuffix("/_SUCCESS")
        docs_df = spark.read.parquet(f"{output_dir}/{completed_path}")
    return docs_df


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets a table for each stage")
    args = parser.parse_args()
    tokenized_df = run(create_spark_session(), args.corpus, args.output)
    tokenized_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
