"""Operators on documents against plain Python, on small rows that hold every odd case."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm.byte_pairs import BytePairs, token_digests, tokenizer_file, with_tokens
from eventide.llm.licenses import CUES, NOTICES, find_licenses, fit_licenses
from eventide.llm.line_quality import clean_lines
from eventide.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from eventide.llm.repeated_lines import drop_repeated_lines
from eventide.llm.repeated_spans import WIDTH, SuffixIndex, drop_repeated_spans, repeated_spans

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, text_key string, removed int, kept string, slot int, token_ids string"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "a", "x", 1, "y", 2, "z") for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies of one hub, shared passages, repeated rows and odd values."""
    draw = random.Random(7)
    words = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(n))
    hub = words(120).split()
    near = []
    for _ in range(300):
        copy = list(hub)
        copy[draw.randrange(len(copy))] = "changed"
        near.append(" ".join(copy))
    passage = words(60)
    texts = [words(draw.randint(1, 90)) for _ in range(60)] + near + [" ".join(hub)] * 3
    texts += [f"{words(20)}\n{passage}\n{words(9)}" for _ in range(12)]
    texts += ["", " \n\t", None, "one", "one", "ab " * 4000, "é" * 6000, words(5000), "a b c d e", "A b C d e"]
    numbered = list(enumerate(texts))
    return [*numbered, numbered[3], numbered[70], (None, texts[5]), (None, None), (4, texts[6])]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def grouped(rows, percent=85):
    """Smallest id reachable from every row, by comparing all pairs of sets."""
    sets = [shingle_set(text) for _, text in rows]
    names = sorted(set(sets), key=len)
    root = {x: x for x in names}

    def find(x):
        while root[x] is not x:
            x = root[x]
        return x

    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            if a and 100 * len(a) >= percent * len(b) and 100 * len(a & b) >= percent * len(a | b):
                root[find(a)] = find(b)
    least = {}
    for (name, _), own in zip(rows, sets):
        if own and name is not None:
            least[find(own)] = min(name, least.get(find(own), name))
    return Counter((name, len(own), least.get(find(own)) if own else name) for (name, _), own in zip(rows, sets))


def test_near_duplicates_equal_all_pairs(spark, rows):
    found = near_duplicate_groups(table(spark, rows)).collect()
    assert Counter((x.doc_id, x.n_shingles, x.component_id) for x in found) == grouped(rows)
    assert all(x.kept == (x.doc_id == x.component_id) for x in found)


def test_one_document_of_each_group_stays(spark, rows):
    docs = table(spark, rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    sets = [shingle_set(x.text) for x in kept.where("text is not null and doc_id is not null").collect()]
    filled = [x for x in sets if x]
    assert len(filled) == len(set(filled)) > 60
    assert not any(100 * len(a & b) >= 85 * len(a | b) for i, a in enumerate(filled) for b in filled[:i])


def uncovered(rows):
    """Bytes, removed bytes, spans and rest of every row, from a table of all strings."""
    last = 1 << 62
    first = {}
    data = [(last if name is None else name, (text or "").encode()) for name, text in rows]
    for name, text in data:
        for i in range(len(text) - WIDTH + 1):
            first[text[i : i + WIDTH]] = min(name, first.get(text[i : i + WIDTH], name))
    found = []
    for (name, text), (own, _) in zip(data, rows):
        gone = bytearray(len(text))
        for i in range(len(text) - WIDTH + 1):
            if first[text[i : i + WIDTH]] < name:
                gone[i : i + WIDTH] = b"\1" * WIDTH
        spans = [[m.start(), m.end()] for m in re.finditer(b"\1+", gone)]
        found.append((own, len(text), str(spans), bytes(x for x, y in zip(text, gone) if not y)))
    return Counter(found)


@pytest.mark.parametrize("common", [0, 1000])
def test_repeated_spans_equal_a_table_of_all_strings(spark, rows, common):
    docs = table(spark, rows).repartition(5, "text")
    found = repeated_spans(docs, common=common).collect()
    assert Counter((x.doc_id, x.n_bytes, str(x.removed), bytes(x.kept)) for x in found) == uncovered(rows)


def test_cut_documents_keep_their_columns_and_valid_text(spark, rows):
    docs = table(spark, rows)
    left = drop_repeated_spans(docs)
    assert left.schema.simpleString() == docs.schema.simpleString()
    assert all("�" not in (x.text or "") for x in left.collect())


def test_suffix_index_over_many_batches():
    import numpy as np
    draw, index, seen = random.Random(1), SuffixIndex(), {}
    for name in range(50):
        suffixes = [bytes(draw.choices(b"ab", k=6)) for _ in range(draw.randint(1, 20))]
        found = index.add(np.array(suffixes, f"S{WIDTH}"), np.full(len(suffixes), name))
        assert found.tolist() == [x in seen for x in suffixes]
        seen |= dict.fromkeys(suffixes)
    assert len(index.levels) <= 8


def test_tokens_equal_the_library(spark, rows):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = [(900, "<|endoftext|> x<|endoftext|>"), (901, "  I'll\r\n\t 12ab漢字🙂 's"), (902, "a" * 3000), (903, "\x00 <|endoftext")]
    want = Counter()
    for name, text in [*rows, *odd]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(b"".join(x.to_bytes(4, "little") for x in ids)).hexdigest()
        want[name, len(ids), digest, hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()] += 1
    assert Counter(map(tuple, token_digests(table(spark, [*rows, *odd]), tokenizer_file()).collect())) == want


def test_merges_take_the_leftmost_lowest_rank():
    pairs = BytePairs(tokenizer_file())
    names = {i: x for i, x in pairs.bytes.items()}
    for piece in (b"hello", b" the", b"aaaaaaa", b"x", b""):
        assert b"".join(names[x] for x in pairs.merged(piece)) == piece


def test_line_quality_measures(spark, rows):
    def measured(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return len(words), sum(map(len, words)), sum((text or "").count(x) for x in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed

    more = [(800, "a | b | c\n" * 30), (801, "x x\nx x\n\n\n"), (802, "word### " * 40)]
    found = clean_lines(table(spark, [*rows, *more])).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, found.collect())) == Counter((i, *measured(text)) for i, text in [*rows, *more])


def test_failed_lines_go_and_lossy_documents_with_them(spark):
    prose = "This line says a whole thing, and it ends as it should."
    menu, symbols = "Home | News | Shop", "Cheap *** offers $$$ here &&& now %%%."
    texts = ["\n".join([prose, prose.upper(), menu]), "\n".join([prose, *[menu] * 20, *[f"{symbols} {i}" for i in range(9)]])]
    first, second = clean_lines(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert first.kept and first.clean_text == f"{prose}\n{prose.upper()}"
    assert not second.kept and second.clean_text == prose


def test_earliest_line_stays(spark):
    line, other = "The same five words again", "Some other line of words"
    rows = [(2, f"{line}\n{other}\nshort"), (1, f"short\n  the SAME five  words again"), (3, f"{other}\n{other}"), (4, None), (5, "")]
    found = {x.doc_id: x for x in drop_repeated_lines(table(spark, rows)).collect()}
    end = len(f"{line}\n{other}\n")
    assert found[1].removed == [] and found[2].kept_text == other and found[2].removed == [[0, len(line)], [end, end + len("short")]]
    assert found[3].kept_text == "" and found[4].kept_text is None and found[5].kept_text == ""


def test_lines_repeat_whatever_their_length_or_script(spark):
    rows = [(1, "Menu\n\n今日は天気がいいので散歩に行きましょう。\n\u3000\n-"), (2, "new\n\n今日は天気がいいので散歩に行きましょう。\n\u3000\n-\n \nmenu")]
    found = {x.doc_id: x.kept_text for x in drop_repeated_lines(table(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "new\n\n\u3000\n "}


def test_licence_notices_are_found_and_prose_is_not(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = fit_licenses(docs)
    notices = [(family, text) for family, texts in NOTICES.items() for text in texts]
    assert all(any(cue in text.lower() for cue in CUES) for _, text in notices)
    rows = [(i, f"Some prose first.\n{text}") for i, (_, text) in enumerate(notices)]
    plain = [(100, "The driver holds a licence to drive, and all seats are reserved."), (101, None), (102, "")]
    found = {(x.doc_id, x.line, x.family) for x in find_licenses(table(spark, [*rows, *plain]), model).collect()}
    assert found == {(i, 1, family) for i, (family, _) in enumerate(notices)}

    # Notices as they stand in source files: wrapped, behind comment marks, and of other versions.
    rows, want = [], []
    for i, (family, text) in enumerate(notices):
        for width in (20, 45, 72):
            lines = textwrap.wrap(text, width)
            rows.append((1000 * width + i, "\n".join(["Copyright some author", "", *[f" * {x}" for x in lines], " *", "More prose."])))
            want.append((1000 * width + i, 2, family))
    versions = [("cc-by-sa", "Licensed under CC BY-SA 3.0."), ("cc-by", "Licensed under CC BY 2.5."), ("gpl", "Licensed under the GNU GPL v3."),
                ("apache", "Licensed under the Apache License, Version 1.1."), ("gpl", "Licensed under the GNU GPLv3.")]
    rows += [(i, "\n" * 200 + text) for i, (_, text) in enumerate(versions)]
    want += [(i, 200, family) for i, (family, _) in enumerate(versions)]
    found = [(x.doc_id, x.line, x.family) for x in find_licenses(table(spark, rows), model).collect()]
    assert sorted(found) == sorted(want)


def test_empty_tables(spark):
    docs = table(spark, []).where(F.lit(True))
    for operator in (near_duplicate_groups, drop_near_duplicates, repeated_spans, drop_repeated_spans, clean_lines, drop_repeated_lines,
                     lambda x: with_tokens(x, tokenizer_file())):
        assert operator(docs).count() == 0


def test_licence_notices_in_odd_places(spark, sf001):
    model = fit_licenses(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    rows = [(1, "Released under the MIT Licence"), (2, "menu\nhome page\nLicensed under CC BY 4.0\nnews and more\nsports" + " word" * 5000),
            (2, "menu\nhome page\nLicensed under CC BY 4.0\nnews and more\nsports" + " word" * 5000), (None, "# All rights reserved."),
            (3, "A licence to fish is sold here.\n\nPermission to land was given."), (4, None), (5, " \n")]
    found = Counter((x.doc_id, x.line, x.family) for x in find_licenses(table(spark, rows), model).collect())
    assert found == Counter({(1, 0, "mit"): 1, (2, 2, "cc-by"): 2, (None, 0, "reserved"): 1})
    assert find_licenses(table(spark, []).where("true"), model).count() == 0


def repeated(rows):
    """Offsets that lines and pairs of sentences of earlier places cover, by a table of all units; ids are distinct and not null."""
    seen, found = {}, {}
    plain = lambda x: re.sub(r"\s+", " ", x.lower()).strip(" ")
    for name, text in sorted(rows):
        gone = set()
        for kind, parts, size in (("line", (text or "").split("\n"), 1), ("pair", re.split(r"(?<=[.!?。！？])", text or ""), 2)):
            start = 0
            for i, part in enumerate(parts):
                whole = "".join(parts[i : i + size])
                unit, place = (kind, plain(whole)), (name, i)
                if unit[1].strip() and (size == 1 and unit[1] or len(unit[1].split(" ")) >= 8 and i + 1 < len(parts)):
                    first = seen.setdefault(unit, place)
                    if first != place and (size == 1 or first[0] != name):
                        gone |= set(range(start, start + len(whole)))
                start += len(part) + (kind == "line")
        found[name] = gone
    return found


def test_passages_repeat_inside_longer_lines_and_wrapped_differently(spark):
    draw = random.Random(4)
    words = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(n))
    passage = [f"{words(12).capitalize()}{draw.choice('.!?')}" for _ in range(5)]
    rows = [(i, "\n".join(f"{words(9)}. {words(7)}!" for _ in range(draw.randint(1, 5)))) for i in range(30)]
    rows += [(100, f"{words(9)}. {' '.join(passage)} {words(9)}."), (101, f"{words(5)}. {' '.join(passage)} {words(30)}"),
             (102, "\n".join(textwrap.wrap(" ".join(passage), 30))), (103, f"{passage[0]} {passage[0]} {passage[0]}"), (104, "... ... !!!"), (105, "... x. ...")]
    found = {x.doc_id: x for x in drop_repeated_lines(table(spark, rows)).collect()}
    want = repeated(rows)
    assert {i: {k for a, b in x.removed for k in range(a, b)} for i, x in found.items()} == want
    assert not want[100] and len(want[101]) >= len(" ".join(passage)) and found[102].kept_text == ""
    assert passage[2] not in found[101].kept_text and found[101].kept_text.startswith(rows[31][1][:8])


def test_wrong_decoded_text_stops_the_pipeline(spark, rows, monkeypatch):
    import corpus_pipeline
    docs = table(spark, rows).drop("token_ids")
    assert corpus_pipeline.tokenized(spark, docs, "").select("text").count() == len(rows)
    monkeypatch.setattr(corpus_pipeline, "with_tokens", lambda docs, _: docs.withColumn("decoded", F.lit("other")))
    with pytest.raises(Exception, match="a decoded text differs"):
        corpus_pipeline.tokenized(spark, docs, "").collect()
