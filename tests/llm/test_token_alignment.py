"""Token alignment against a byte-by-byte version that uses both tokenizers directly."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm.token_alignment import BYTE_FILE, PIECE_FILE, align_tokens, entry_bytes

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_FILE, PIECE_FILE)]


def spelled(texts):
    """(ids, bytes of each token) per text for both vocabularies; None where bytes get lost."""
    merges, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    merges.encode_special_tokens = True
    for text in texts:
        if not text:
            yield None
            continue
        a = merges.encode(" " + text, add_special_tokens=False).ids
        b = pieces.encode(text)
        tokens = ([entry_bytes(merges.id_to_token(i)) for i in a],
                  [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(pieces.id_to_piece, b))])
        whole = (" " + text).encode()
        yield (a, tokens[0], b, tokens[1]) if b"".join(tokens[0]) == b"".join(tokens[1]) == whole else None


def expected(texts):
    rows, total = [], Counter()
    for found in spelled(texts):
        if found is None:
            rows.append((0, 0, 0, 0, "", Counter()))
            continue
        a, a_bytes, b, b_bytes = found
        owners = [[i for i, token in enumerate(side) for _ in token] for side in (a_bytes, b_bytes)]
        links = Counter((a[i], b[j]) for i, j in set(zip(*owners)))
        total.update(links)
        ends = [{sum(map(len, side[:i + 1])): i + 1 for i in range(len(side))} for side in (a_bytes, b_bytes)]
        groups, i, j = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            ids = a[i:ends[0][end]], b[j:ends[1][end]]
            groups.append("|".join(",".join(map(str, x)) for x in ids))
            i, j = ends[0][end], ends[1][end]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        rows.append((len(a), len(b), len(groups), links.total(), digest, links))
    most = defaultdict(int)
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    return {i: (*row[:4], sum(n for p, n in row[5].items() if total[p] == most[p[1]]),
                sum(n * total[p] for p, n in row[5].items()), row[4]) for i, row in enumerate(rows)}


@pytest.mark.parametrize("common_pairs", [0, 40, 300_000])
def test_equals_a_plain_alignment(spark, common_pairs):
    """Made-up texts from awkward units, some of which a tokenizer does not give back."""
    draw = random.Random(9)
    units = ["the", " the", "ing", "é", "日本", "😀", " ", "  ", "\n", "\t", "'s", "123", "<|endoftext|>", "</s>",
             "<0x41>", "ﬁ", "é", "　", "\x00", "xyzzy", "Q", ".", "...", " and"]
    texts = ["".join(draw.choices(units, k=draw.randrange(1, 40))) for _ in range(120)]
    texts += [None, "", " ", "a", "▁", "one ▁ two", "repeated", "repeated", "ab" * 3000, "x ", "x  ", "é y"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, pairs string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *FILES, common_pairs=common_pairs).collect()}
    assert got == expected(texts)


def test_repeated_rows_long_words_and_no_rows(spark):
    docs = spark.createDataFrame([("a", "x" * 300_000), ("a", "x" * 300_000)], "doc_id string, text string")
    first, second = align_tokens(docs, *FILES).collect()
    assert first == second and first.n_links == first.n_a + first.n_b - first.n_groups > 0
    assert align_tokens(docs.where("false"), *FILES).collect() == []
