"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination,
    embeddings,
    language,
    line_chunks,
    simhash,
    spans,
    substrings,
    toxicity,
    urls,
)
from starmart.llm.frames import read_corpus
from starmart.llm.hard_negatives import Mining, mine_hard_negatives
from starmart.llm.packing import Harmonic, pack_sequences
from starmart.llm.sharding import Ring, assign_shards, write_shards
from starmart.llm.whitening import fit_whitening, whiten
from starmart.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. An output folder that exists already is an error, and stays as it is."""
    options = _build_parser().parse_args(arguments)
    result = options.run(_read(options.input), options)
    if options.run is shard:
        write_shards(result, options.output)
    else:
        result.write.parquet(options.output)


def identify_languages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add each document's language and the confidence in it."""
    labelled = _read(options.labelled) if options.labelled else docs
    return language.identify_languages(docs, language.train_language_model(labelled))


def dedup_lines(docs: DataFrame, options: Namespace) -> DataFrame:
    """Cut repeated blocks of lines, except where they first occur."""
    return line_chunks.remove_repeated_chunks(docs)


def dedup_documents(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def dedup_substrings(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add the spans that long repeated strings cover, and the bytes outside them."""
    return substrings.remove_repeated_substrings(docs)


def dedup_spans(docs: DataFrame, options: Namespace) -> DataFrame:
    """Cut long repeated spans of words, except where they first occur."""
    return spans.remove_repeated_spans(docs, options.min_words)


def whiten_vectors(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Add each embedding's principal components, scaled to unit variance."""
    return whiten(
        vectors,
        fit_whitening(
            _read(options.fit_on) if options.fit_on else vectors, options.components
        ),
    )


def mine_negatives(vectors: DataFrame, options: Namespace) -> DataFrame:
    """List training triples of an anchor, a positive and a hard negative."""
    return mine_hard_negatives(
        vectors, F.expr(options.anchors), Mining(options.positives, options.negatives)
    )


def dedup_vectors(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Keep one embedding of each group of near duplicates."""
    return embeddings.find_near_duplicate_vectors(vectors).filter("kept")


def find_leaks(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add the benchmark items that each document quotes."""
    return decontamination.find_leaks(docs, _read(options.benchmark))


def score_toxicity(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add each document's toxicity, learned from confirmed examples with the input as unlabelled text."""
    return toxicity.score_toxicity(
        docs,
        toxicity.train_toxicity_model(_read(options.confirmed), docs, options.prior),
    )


def judge_urls(pages: DataFrame, options: Namespace) -> DataFrame:
    """Add whether each page is allowed or blocked."""
    links = urls.build_alias_links(pages)
    if options.redirects:
        links = links.union(_read(options.redirects).select("source", "target"))
    return urls.apply_url_rules(pages, _read(options.rules), links)


def pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_sequences(
        docs,
        options.tokenizer,
        options.end_id,
        options.pad_id,
        Harmonic(options.capacity),
    )


def shard(rows: DataFrame, options: Namespace) -> DataFrame:
    """Deal the rows out to one subfolder per shard, in equal numbers."""
    return assign_shards(rows, Ring(options.shards), options.key)


def _read(path: str) -> DataFrame:
    return read_corpus(SparkSession.getActiveSession() or build_session(), path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starmart.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[DataFrame, Namespace], DataFrame], columns: str = "doc_id, text"
    ) -> Callable:
        own = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.add_argument("input", help=f"a table with {columns}")
        own.add_argument("output", help="a folder that does not exist yet")
        own.set_defaults(run=run)
        return own.add_argument

    option = command(identify_languages, "text")
    option(
        "--labelled", help="a table with text, lang to learn from (default: the input)"
    )
    command(dedup_lines)
    command(dedup_documents)
    command(dedup_substrings)
    option = command(dedup_spans)
    option("--min-words", type=int, default=20, help="the shortest span that is cut")
    command(dedup_vectors, "vec_id, embedding, label")
    option = command(whiten_vectors, "embedding")
    option("--components", type=int, help="the number of components (default: all)")
    option("--fit-on", help="a table with embedding to learn from (default: the input)")
    option = command(mine_negatives, "vec_id, embedding, label")
    option("--anchors", required=True, help="a SQL condition that picks the anchors")
    option(
        "--positives", type=int, default=Mining.positives, help="positives per anchor"
    )
    option(
        "--negatives", type=int, default=Mining.negatives, help="negatives per positive"
    )
    option = command(find_leaks, "text")
    option("--benchmark", required=True, help="a table with item_id, question, answer")
    option = command(score_toxicity, "text")
    option("--confirmed", required=True, help="a table with the text of toxic examples")
    option(
        "--prior",
        required=True,
        type=float,
        help="the share of the input that is toxic",
    )
    option = command(judge_urls, "url, html")
    option("--rules", required=True, help="a table with host, path, verdict")
    option("--redirects", help="a crawler's redirect log, with source, target")
    option = command(pack)
    option(
        "--tokenizer", required=True, help="a vocabulary file of the tokenizers library"
    )
    option("--end-id", required=True, type=int, help="the id that ends a document")
    option("--pad-id", type=int, default=0, help="the id that fills a sequence")
    option(
        "--capacity", type=int, default=Harmonic.capacity, help="tokens per sequence"
    )
    option = command(shard, "the key column")
    option("--shards", required=True, type=int, help="the number of shards")
    option("--key", default="doc_id", help="the column that places a row")
    return parser
