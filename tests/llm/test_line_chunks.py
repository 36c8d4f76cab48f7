from __future__ import annotations

import random
from itertools import combinations, pairwise

from starmart.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    sort_rows,
    preserves_extra_columns,
    random_text,
    add_extra_columns,
)
from tests.support import rows

RESULT_COLUMNS = (
    "doc_id",
    "text",
    "n_lines",
    "n_lines_removed",
    "n_chunks_removed",
    "n_edge_lines_removed",
)


def random_lines(rng, count):
    return [random_text(rng, 6) for _ in range(count)]


def find_duplicate_blocks(blocks, lines, seen):
    """Return the line ranges of blocks that are in `seen` or repeat an earlier, non-overlapping block of this document."""
    first_end_by_content, duplicates = {}, []
    for start, end in blocks:
        content = tuple(lines[start:end])
        if (
            first_end_by_content.setdefault(content, end) <= start or content in seen
        ) and sum(bool(x.strip()) for x in content) > 1:
            duplicates.append(range(start, end))
    seen.update(first_end_by_content)
    return duplicates


def reference_deduplicate_chunks(documents):
    """Deduplicate documents sequentially in ID order, tracking every chunk and line pair seen so far."""
    seen_chunks = set()
    seen_pairs = set()
    results = {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = text.encode().split(b"\n") if text else []
        non_blank = [n for n, line in enumerate(lines) if line.strip()]
        chunks = find_duplicate_blocks(
            ChunkingConfig().chunks(lines), lines, seen_chunks
        )
        pairs = find_duplicate_blocks(
            [(first, second + 1) for first, second in pairwise(non_blank)],
            lines,
            seen_pairs,
        )
        removed = set().union(*chunks, *pairs)
        deduped_text = (
            text
            and b"\n".join(
                line for n, line in enumerate(lines) if n not in removed
            ).decode()
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(removed),
            len(chunks),
            len(removed.difference(*chunks)),
        )
    return sort_rows(results[document] for document in documents)


def test_shifted_block_is_removed_as_chunks_with_line_pairs_only_at_edges(table):
    rng = random.Random(5)
    block = random_lines(rng, 200)
    documents = [
        (shift, "\n".join(random_lines(rng, shift) + block + random_lines(rng, 2)))
        for shift in range(10)
    ]
    shifted_docs = remove_repeated_chunks(table(DOCUMENT_SCHEMA, documents)).filter(
        "doc_id > 0"
    )
    counts = rows(
        shifted_docs,
        "n_lines_removed",
        "n_chunks_removed > 50",
        "n_edge_lines_removed <= 12",
    )
    assert counts == [(200, True, True)] * 9


def test_chunks_cover_all_lines_and_boundaries_are_shift_invariant():
    rng = random.Random(1)
    block = [line.encode() for line in random_lines(rng, 300)]
    boundaries = {start for start, _ in ChunkingConfig().chunks(block) if start > 3}
    assert 70 < len(boundaries) < 130
    for shift in range(1, 6):
        chunks = list(
            ChunkingConfig().chunks(
                [line.encode() for line in random_lines(rng, shift)] + block
            )
        )
        assert [line for start, end in chunks for line in range(start, end)] == list(
            range(300 + shift)
        )
        assert {start - shift for start, _ in chunks if start - shift > 3} == boundaries


def test_deduplication_matches_sequential_reference(table):
    rng = random.Random(2)
    footer = random_lines(rng, 12)
    long_text = "\n".join(random_lines(rng, 20_000))
    documents = [
        (n, "\n".join(random_lines(rng, n % 7) + footer + random_lines(rng, n % 3)))
        for n in range(60)
    ]
    documents += [
        (100, None),
        (101, ""),
        (102, "\n" * 50),
        (103, "été\r\n" * 100),
        (104, long_text),
        (105, "new\n" + long_text),
    ]
    documents += [
        (None, "\n".join(footer)),
        (None, None),
        (5, random_text(rng, 9)),
        documents[0],
        documents[9],
    ]
    result = remove_repeated_chunks(table(DOCUMENT_SCHEMA, documents).repartition(3))
    assert rows(result, *RESULT_COLUMNS) == reference_deduplicate_chunks(documents)


def test_short_block_removal_matches_brute_force_search_at_any_offset(table):
    rng = random.Random(4)
    blocks = [random_lines(rng, size) for size in (2, 3, 4, 5) for _ in range(3)] + [
        ["ka", "", " ", "lo"]
    ]
    texts = [
        random_lines(rng, n_before) + block[n_skipped:] + random_lines(rng, n_after)
        for block in blocks
        for n_before, n_skipped, n_after in (
            (0, 0, 1),
            (1, 0, 0),
            (0, 0, 4),
            (4, 0, 0),
            (3, 0, 3),
            (2, 1, 2),
            (0, 0, 0),
        )
    ]
    rng.shuffle(texts)
    texts += [list("abxab"), list("ccc"), list("ddddd"), list("efefef")]
    expected, seen_text = [], "\n"
    for doc_id, lines in enumerate(texts):
        removed = set()
        for first, last in combinations(
            [n for n, line in enumerate(lines) if line.strip()], 2
        ):
            if "\n".join(["", *lines[first : last + 1], ""]) in seen_text + "\n".join(
                [*lines[:first], ""]
            ):
                removed.update(range(first, last + 1))
        expected.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
                len(removed),
            )
        )
        seen_text += "\n".join([*lines, "<end>", ""])
    result = remove_repeated_chunks(
        table(DOCUMENT_SCHEMA, [(n, "\n".join(lines)) for n, lines in enumerate(texts)])
    )
    assert rows(result, "doc_id", "text", "n_lines_removed") == expected


def test_empties_duplicate_document_but_keeps_single_repeated_lines(table):
    documents = [
        (2, "a\nb\nc\nd\ne"),
        (1, "a\nb\nc\nd\ne"),
        (3, "a\nx\nc\ny\ne"),
        (4, "a"),
        (5, "a"),
        (6, "A\nb "),
    ]
    result = remove_repeated_chunks(
        add_extra_columns(table(DOCUMENT_SCHEMA, documents), "n_lines")
    )
    assert rows(result, "doc_id", "text") == [
        (1, "a\nb\nc\nd\ne"),
        (2, ""),
        *documents[2:],
    ]
    assert preserves_extra_columns(result)


def test_keeps_one_occurrence_when_doc_ids_are_equal(table):
    block = "\n".join(random_lines(random.Random(3), 30))
    result = remove_repeated_chunks(
        table(DOCUMENT_SCHEMA, [(1, f"{block}\none"), (1, f"{block}\nother")])
    )
    [(min_removed,), (max_removed,)] = rows(result, "n_lines_removed")
    assert min_removed == 0 and max_removed > 20


def test_empty_table(table):
    assert (
        rows(remove_repeated_chunks(table(DOCUMENT_SCHEMA, [])), *RESULT_COLUMNS) == []
    )
