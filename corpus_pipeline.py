"""Filter raw documents for toxicity, then deduplicate, decontaminate, redact and tokenize them.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages but the last preserve their input columns. Null and empty
texts pass through every stage and produce documents with no tokens. The second stage removes
duplicate rows, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from blotter import build_session
from blotter.llm import bpe, decontamination, jaccard, personal_data, toxicity
from blotter.llm.documents import load
from blotter.llm.queries import RANK_FILE, tokenizer_path, training_labels
from blotter.scratch import keeping_only_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return jaccard.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) with placeholders such as ``[EMAIL]``."""
    return personal_data.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning ``doc_id``, ``n_tokens`` and the packed token ``ids``."""
    return bpe.encode_documents(docs, bpe.Vocabulary.read(tokenizer_path(RANK_FILE)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("bpe_encoding", encode_tokens),
]


@keeping_only_result
def _materialize_stage(spark: SparkSession, sf_dir: str, number: int) -> DataFrame:
    """Materialize stage ``number`` as Parquet, then delete the earlier stages' intermediate data."""
    docs = (
        _materialize_stage(spark, sf_dir, number - 1)
        if number
        else load(spark, sf_dir, "documents")
    )
    _, stage = STAGES[number]
    return stage(spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the final stage's output."""
    return _materialize_stage(spark, sf_dir, len(STAGES) - 1)


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    parser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on this machine"
    )
    args = parser.parse_args()
    spark = build_session("blotter corpus pipeline", args.local_cores)
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
