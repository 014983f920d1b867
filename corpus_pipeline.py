"""Build packed training sequences from raw documents: quality filtering, deduplication, secret redaction, packing.

Each stage takes the session, the previous stage's output, and the input table directory. It returns a lazy
DataFrame that may depend on temporary tables in ``spark.checkpoint.dir``. ``run`` cleans these up by passing
each stage a ``scratch`` space; a stage called without one leaves them in place.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from playfactor.llm import exact_dedup, near_dedup, packing, quality, secret_scan
from playfactor.llm.frames import WIDE_ROW_WRITE_OPTIONS
from playfactor.llm.minhash import SimilarityConfig
from playfactor.llm.queries import WORD_VOCABULARY, read
from playfactor.llm.tokens import Vocabulary, tokenizer_file
from playfactor.runtime.files import HadoopFileSystem
from playfactor.runtime.scratch import Scratch, scratch_path
from playfactor.runtime.session import build_session, short_lived_shuffles


def keep_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Train a quality classifier on the ``labels`` table in ``sf_dir`` and drop the rows it rejects.

    Null text is treated as empty. Only the text affects the prediction, so duplicate rows get the same result.
    """
    return quality.fit_quality_model(docs, read(spark, sf_dir, "labels")).keep_good(
        docs
    )


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id.

    Null and empty texts compare equal, identical rows collapse to one, and rows with a null id are dropped.
    """
    scratch = scratch or Scratch(spark)
    with exact_dedup.DigestIndex(spark, scratch.path("digests")) as index:
        return exact_dedup.drop_exact_duplicates(docs, index, scratch)


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Cluster documents at 80% similarity of five-word shingles and keep the smallest id in each cluster.

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return near_dedup.drop_near_duplicates(
        docs, scratch or Scratch(spark), SimilarityConfig(percent=80, words=5)
    )


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars``. All rows are kept; those without secrets are unchanged."""
    return secret_scan.redact_secrets(docs, secret_scan.fit_cutoffs(docs))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Split each row with an id into chunks of token ids and assign them positions in 2,048-token sequences.

    Null or empty text yields one chunk with only the end token. ``packing.assemble_sequences`` concatenates the chunks.
    """
    chunks = packing.split_into_chunks(
        docs, Vocabulary.load(tokenizer_file(WORD_VOCABULARY)), end_id=0
    )
    return packing.assign_sequences(
        (scratch or Scratch(spark)).table(chunks, WIDE_ROW_WRITE_OPTIONS)
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next.

    Only the final table is kept, at ``output_path`` or by default in a new directory under ``spark.checkpoint.dir``.
    """
    output_path = output_path or scratch_path(spark, "sequences")
    HadoopFileSystem(spark).require_absent(output_path)
    docs = read(spark, sf_dir)
    with Scratch(spark) as pipeline_scratch, short_lived_shuffles(spark):
        paths = [*(pipeline_scratch.path(name) for name, _ in STAGES[:-1]), output_path]
        for (_, stage), path in zip(STAGES, paths):
            with Scratch(spark) as scratch:
                stage(spark, docs, sf_dir, scratch).write.options(
                    **WIDE_ROW_WRITE_OPTIONS
                ).parquet(path)
            docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.output)
