"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves the input schema, regardless of the number or names of its columns. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Mapping, Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tonnewise.llm.corpus import read_documents
from tonnewise.llm.importance import ResamplingConfig, filter_resampled
from tonnewise.llm.jaccard_join import drop_near_duplicates
from tonnewise.llm.mixing import mix_sources
from tonnewise.llm.queries import SOURCE_WEIGHTS, read_good_documents
from tonnewise.llm.sequences import pack_tokens, build_training_sequences
from tonnewise.llm.substring_dedup import remove_repeated_passages
from tonnewise.llm.tokenizing import resolve_tokenizer_path
from tonnewise.operators.frames import content_label
from tonnewise.session import build_session
from tonnewise.sources.datasets import (
    get_current_label,
    read_current_table,
    write_table,
)
from tonnewise.sources.folders import resolve_output_folder

# Tokenizer used for the training sequences, and its end-of-text token id.
TOKENIZER = "byte_bpe_50k.json"
END_ID = 50256


def filter_by_quality(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    share: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Filter documents by importance resampling, using those labelled high quality as the target distribution.

    ``share`` is the fraction to sample. By default, the sample size is the number of plausibly high-quality documents.
    Null and empty texts are dropped, long texts are scored in full, and duplicate rows are kept or dropped together.
    """
    return filter_resampled(
        docs,
        read_good_documents(spark, sf_dir),
        settings=ResamplingConfig(seed=seed),
        share=share,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates, comparing full texts.

    Null ids sort last. Rows with the same id and text are deduplicated to one row, regardless of input order. Null and
    empty texts are never treated as duplicates of other documents.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents that lose all their words.

    Documents with nothing removed, including those with null text, are unchanged. For the rest, ``n_chars`` is
    recomputed. Texts of any length are searched in full, and duplicate rows count as repeats of each other.
    """
    deduped_df = remove_repeated_passages(docs).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: col("document")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_removed") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*[column.alias(name) for name, column in columns.items()])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source toward its target weight, measured in words. Copies keep their original id.

    A null source is treated as a separate source, and null or empty texts have zero weight. Long texts are never split,
    and duplicate rows are sampled the same number of times.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens, followed by the end-of-text token, into sequences of 2,048 tokens.

    Copies of a text never share a sequence, and only texts longer than a sequence are split. A null or empty text
    contributes only the end-of-text token. Ids and sources may be null.
    """
    return pack_tokens(docs, resolve_tokenizer_path(TOKENIZER))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    resume: bool = False,
    stage_kwargs: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing assignments.

    Each stage's result is written as a Parquet table under ``output`` (by default, a new directory in
    ``spark.checkpoint.dir``) and read back as input to the next stage. The assignments refer to the texts in the
    ``source_mixing`` table. ``stage_kwargs`` maps stage names to extra keyword arguments.

    With ``resume``, the latest run in ``output`` continues after its last completed stage, unless the input files or
    ``stage_kwargs`` have changed. Each table is labelled with the run that wrote it, so stale downstream tables from an
    earlier run are never mistaken for completed stages.
    """
    output_dir = resolve_output_folder(spark, output, "corpus_pipeline")
    stage_kwargs = stage_kwargs or {}
    input_digest = _compute_input_digest(spark, sf_dir, stage_kwargs)
    latest_label = get_current_label(spark, f"{output_dir}/{STAGES[0][0]}") or ""
    run_label = (
        latest_label
        if resume and latest_label.startswith(input_digest)
        else f"{input_digest}-{uuid4().hex}"
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if get_current_label(spark, f"{output_dir}/{name}") == run_label:
            docs = read_current_table(spark, f"{output_dir}/{name}")
        else:
            docs = write_table(
                stage(spark, docs, sf_dir, **stage_kwargs.get(name, {})),
                f"{output_dir}/{name}",
                label=run_label,
            )
    return docs


def write_sequences(spark: SparkSession, output: str) -> DataFrame:
    """Write the ``sequences`` table of token ids for a completed run, using ``token_ids`` as intermediate storage."""
    table_paths = [f"{output}/{name}" for name, _ in STAGES]
    run_labels = {get_current_label(spark, path) for path in table_paths}
    if len(run_labels) > 1 or None in run_labels:
        raise FileNotFoundError(f"the latest run in {output} is not finished")
    docs, packing_df = (read_current_table(spark, path) for path in table_paths[-2:])
    sequences_df = build_training_sequences(
        docs,
        packing_df,
        f"{output}/token_ids",
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
    )
    return write_table(sequences_df, f"{output}/sequences", label=run_labels.pop())


def _compute_input_digest(
    spark: SparkSession, sf_dir: str, stage_kwargs: Mapping[str, Mapping]
) -> str:
    """Hash the stage arguments and the input files' paths, sizes and modification times, without reading contents."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    file_metadata_df = spark.read.load(
        table_paths, format="binaryFile", recursiveFileLookup=True
    ).drop("content")
    sorted_kwargs = sorted(
        (stage, *item)
        for stage, kwargs in stage_kwargs.items()
        for item in kwargs.items()
    )
    return sha256(
        f"{content_label(file_metadata_df)} {sorted_kwargs}".encode()
    ).hexdigest()[:16]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of every stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that the latest run finished",
    )
    parser.add_argument(
        "--share",
        type=float,
        help="of the documents to draw by quality; default: all plausible ones",
    )
    parser.add_argument("--seed", type=int, help="of that draw")
    parser.add_argument(
        "--sequences", action="store_true", help="also write the sequences of token ids"
    )
    args = parser.parse_args(argv)
    sampling_kwargs = {
        name: value
        for name in ("share", "seed")
        if (value := getattr(args, name)) is not None
    }
    spark = build_session()
    run(
        spark,
        args.data,
        args.output,
        args.resume,
        {"quality_classifier": sampling_kwargs},
    )
    for name, _ in STAGES:
        print(
            f"{name}: {read_current_table(spark, f'{args.output}/{name}').count()} rows"
        )
    if args.sequences:
        print(f"sequences: {write_sequences(spark, args.output).count()} rows")


if __name__ == "__main__":
    main()
