"""Token alignment against a plain count over whole texts."""

import os
from collections import Counter
from hashlib import sha256

import pytest

from trisketch.llm import alignment

# Made-up texts with odd characters, special-token names and irregular white space.
TEXTS = ["the cat sat on the mat", "the the the cat", None, "", " ", "  two  spaces\n\nand lines \t", "naïve café 中文字符",
         "<|endoftext|> and <s> stay text", "▁ is not a space", "x" * 300, "a b 　 c", "ﬁ ligature ½", "é é",
         "tail space ", "\x00 null \x1c mark", "12345 don't WE'LL it's", "🎉🎉 done", "the cat sat on the mat"] + [
    f"row {i} the cat {'sat ' * (i % 7)}{i * 7919}" for i in range(40)]


def plain_alignment(texts, folder):
    import sentencepiece
    from tokenizers import Tokenizer
    a_tok = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_tok.encode_special_tokens = True
    b_tok = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {
        chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    found, counts = [], Counter()
    for text in texts:
        want = b" " + (text or "").encode()
        a = a_tok.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tok.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a_tok.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b_tok.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [b_tok.id_to_piece(i)]]
        if not text or b"".join(bytes_a) != want or b"".join(bytes_b) != want:
            found.append(None)
            continue
        groups, at_a, at_b, i, j, links = [[[], []]], 0, 0, 0, 0, []
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                groups[-1][0].append(a[i])
                at_a, i = at_a + len(bytes_a[i]), i + 1
            else:
                groups[-1][1].append(b[j])
                at_b, j = at_b + len(bytes_b[j]), j + 1
            if at_a == at_b:
                links.append((groups[-1][0][-1], groups[-1][1][-1]))
                groups.append([[], []])
        counts.update(links)
        found.append((a, b, groups[:-1], links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    out = []
    for f in found:
        if f is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        a, b, groups, links = f
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((len(a), len(b), len(groups), len(links), sum(counts[k] == best[k[1]] for k in links),
                    sum(counts[k] for k in links), sha256(text.encode()).hexdigest()))
    return out, counts


def test_alignment_equals_plain_count(spark, monkeypatch):
    rows = [(i, 7, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, pair int, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(df).collect()}
    want, _ = plain_alignment(TEXTS, os.environ["TOKENIZER_DIR"])
    assert got == dict(enumerate(want))
    assert sum(w[0] == 0 for w in want) < 8


def test_pair_counts_and_planes(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").coalesce(1)
    index = alignment.alignment_index(df, os.environ["TOKENIZER_DIR"])
    _, counts = plain_alignment(TEXTS, os.environ["TOKENIZER_DIR"])
    got = {(r.pair // 32000, r.pair % 32000): r.n_links for r in alignment.pair_counts(index).collect()}
    assert got == dict(counts) and max(got.values()) > 40


def test_parts_of_a_long_text_join_up(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    aligner = alignment.Aligner(os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                os.path.join(folder, "piece_bpe_32k.model"))
    text = " ".join(f"word{i} of  {i * 31}\n" for i in range(400))
    whole = list(alignment._align_rows(aligner, [text.encode(), b"other"]))
    monkeypatch.setattr(alignment, "PART_CHARS", 50)
    assert len(list(alignment.text_parts(text, 50))) > 20
    parts = list(alignment._align_rows(aligner, [text.encode(), b"other"]))
    assert [p[:4] for p in parts] == [w[:4] for w in whole]
    assert all((p[4] == w[4]).all() for p, w in zip(parts, whole))


@pytest.mark.parametrize("texts", [[], [None, None]])
def test_no_tokens_at_all(spark, texts):
    df = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    assert [tuple(r)[1:] for r in alignment.align_documents(df).collect()] == [(0, 0, 0, 0, 0, 0, "")] * len(texts)


def test_documents_of_the_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()
    want, _ = plain_alignment([r.text for r in rows], os.environ["TOKENIZER_DIR"])
    found = alignment.aligned_documents(spark, folder)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == dict(zip([r.doc_id for r in rows], want))
