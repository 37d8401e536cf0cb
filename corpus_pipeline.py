"""Build training sequences: filter by quality and language, deduplicate, tokenize and pack.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

``FOLDER`` contains the ``documents`` and ``labels`` tables. Each stage takes a SparkSession, the
previous stage's output and the input folder. Every stage except packing preserves its input
columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillworks.llm import language_id, packing, quality_rules, simhash
from tillworks.llm.inputs import (
    prefer_small_batches,
    limit_resource_usage,
    get_tokenizer_path,
)
from tillworks.llm.queries import PACKING_TOKENIZER
from tillworks.scratch import materialize, released_afterwards, temporarily
from tillworks.session import build_session
from tillworks.sources.feeds import read_feed

log = logging.getLogger("corpus_pipeline")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train quality rules on the labelled data in ``sf_dir`` and drop documents scoring below 0.3.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    prefer_small_batches(spark)
    training_dfs = read_feed(spark, sf_dir, "documents"), read_feed(
        spark, sf_dir, "labels"
    )
    return quality_rules.filter_by_quality(docs, quality_rules.train(*training_dfs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the ``lang`` column and drop documents that match no known language.

    Documents whose text is null or has no letters are also dropped. A null ``lang`` does not
    exclude a document. Duplicate rows are either all kept or all dropped.
    """
    prefer_small_batches(spark)
    return language_id.filter_identified(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest ID in each connected component.

    Duplicate rows belong to the same component. All null and empty texts also share one.
    """
    prefer_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk with its token IDs, their checksum and its position in a packed sequence.

    Null or empty text becomes a single EOS token. Duplicate rows are packed separately.
    """
    prefer_small_batches(spark)
    chunks_df = packing.tokenize_and_chunk(docs, get_tokenizer_path(PACKING_TOKENIZER))
    packed_df = packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Each intermediate result is deleted once the next is written, so at most two filtered copies of
    the corpus exist at a time. Input and output row counts are logged for each filter.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_feed(spark, sf_dir, "documents")
    with limit_resource_usage(spark), ExitStack() as cleanup_stack:
        for name, stage in filter_stages:
            with cleanup_stack.pop_all(), released_afterwards(spark):
                input_count = docs.count()
                docs = cleanup_stack.enter_context(
                    temporarily(stage(spark, docs, sf_dir))
                )
                log.info("%s kept %d of %d documents", name, docs.count(), input_count)
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line and clean up its temporary files."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session("corpus-pipeline")
    with released_afterwards(spark):
        run(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
