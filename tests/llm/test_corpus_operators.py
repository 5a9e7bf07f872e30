"""Corpus operators against plain versions of what they promise, on small made-up documents."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from phredflow.llm import exact_copies, language, mixing, neighbours, packing, quality, repeated_bytes, repeated_lines, sampling, simhash, suffixes, token_files
from phredflow.llm.tokens import tokenizer_json

SCHEMA = "doc_id bigint, text string, lang string, source string, name string, start int, size int, print int"

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew strong coffee near an old stone bridge".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j % 7 or ''}" for i, j in zip(rng.integers(0, len(WORDS), n), rng.integers(0, 30, n)))


@pytest.fixture(scope="module")
def texts():
    shared, base = prose(1, 60), prose(2, 400)
    return [
        None, "", " \n\t ", "a", "One two three", "one  TWO three", "ä" * 70000, "Σigma café <|endoftext|> it's",
        base, base, base.replace(" ", "  "), base.replace("fox", "cat", 1), f"{prose(3, 90)}\n{shared}\n{prose(4, 80)}",
        f"{prose(5, 70)}\n{shared}", f"{shared} {shared}", "abc" * 300, prose(6, 9000), "x" * 199, "y" * 200, "y" * 200 + "z",
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Columns besides the first four only clash with names that the operators use inside.
    rows = [(7 * i + 3, text, ("en", None)[i % 2], ("b", "a", None)[i % 3], "n", 1, 2, 3) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def by_id(texts):
    return {7 * i + 3: text or "" for i, text in enumerate(texts)}


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 7, 9, 150):
        for letters in (b"ab\0", b"a", bytes(range(256))):
            text = bytes(rng.choice(list(letters), n).tolist())
            data = np.frombuffer(text, np.uint8)
            order = suffixes.suffix_array(data)
            assert order.tolist() == sorted(range(n), key=lambda i: text[i:])
            for k, shared in enumerate(suffixes.common_prefixes(data, order)[1:], 1):
                one, other = text[order[k - 1] :], text[order[k] :]
                assert one[:shared] == other[:shared] and one[shared : shared + 1] != other[shared : shared + 1]


@pytest.mark.parametrize("shard_passages", [4096, 1])
def test_repeated_bytes_go_wherever_they_start_twice(documents, by_id, shard_passages):
    raw = {i: text.encode() for i, text in by_id.items()}
    starts = Counter(t[k : k + 200] for t in raw.values() for k in range(len(t) - 199))
    for row in repeated_bytes.remove_repeated_bytes(documents, shard_passages=shard_passages).collect():
        text = raw[row.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if starts[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert row.n_bytes == len(text)
        assert bytes(row.kept) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert sum(span.end - span.start for span in row.removed) == gone.sum()


@pytest.mark.parametrize("block_bytes", [1 << 16, 37])
def test_exact_copies_keep_the_longest_then_the_smallest_id(documents, by_id, block_bytes):
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", text) for i, text in by_id.items()}
    groups = defaultdict(list)
    for i, text in plain.items():
        groups[text].append((-len(by_id[i]), i))
    for row in exact_copies.exact_copies(documents, block_bytes).collect():
        group = groups[plain[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(group)[1], len(group), min(group)[1] == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(plain[row.doc_id].encode()).hexdigest()
    assert exact_copies.drop_exact_copies(documents).count() == len(groups)


def test_rows_that_repeat_a_whole_document_stay_together(documents):
    twice = exact_copies.exact_copies(documents.union(documents), 37)
    assert twice.count() == 2 * documents.count()
    assert twice.where("kept").count() == 2 * twice.where("kept").select("doc_id").distinct().count()


def test_one_row_is_kept_of_a_document_that_was_loaded_twice(spark):
    rows = [(1, prose(60, 90)), (2, prose(61, 90)), (None, prose(62, 90)), (None, prose(63, 90))]
    once = spark.createDataFrame(rows, "doc_id long, text string")
    for drop in (exact_copies.drop_exact_copies, simhash.drop_near_copies):
        assert sorted(drop(once.union(once)).collect(), key=str) == sorted(once.collect(), key=str)


def test_rows_with_the_same_id_or_none_are_mixed_by_themselves(spark):
    # The second source is large, so the first is taken as often as allowed.
    rows = [((7, None)[i % 2], prose(100 + i, 50), "a") for i in range(20)] + [(i, prose(200 + i, 500), "b") for i in range(20)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    copies = Counter(row.text for row in mixed.where("source = 'a'").collect())
    assert copies == {text: 3 for _, text, source in rows if source == "a"}


def test_repeated_lines_keep_the_first(documents, by_id):
    found = {row.doc_id: row for row in repeated_lines.remove_repeated_lines(documents).collect()}
    seen = set()
    for i in sorted(by_id):
        left, gone, at = [], [], 0
        for line in by_id[i].split("\n"):
            key = tuple(line.lower().split())
            if key and key in seen:
                gone.append((at, at + len(line)))
            else:
                left.append(line)
            seen.add(key)
            at += len(line) + 1
        assert (found[i].text or "") == "\n".join(left)
        spans = [(span.start, span.end) for span in found[i].removed]
        # The places cover all lines that went, and the rest of the original is the text returned.
        assert all(any(start <= a and b <= end for start, end in spans) for a, b in gone)
        assert "".join(by_id[i][end:start] for (_, end), (start, _) in zip([(0, 0), *spans], [*spans, (len(by_id[i]), 0)])) == (found[i].text or "")
        assert found[i].n_removed == len(by_id[i]) - len(found[i].text or "")


def test_cut_places_and_what_is_left():
    long = "This sentence is long enough to stand alone. So is this one, which comes after it."
    for text in ("a", "a\nb", "a\nb\n", "\na\n\nb", f"{long}\na", f"a\n{long}", f"{long}\n{long}"):
        pieces = []
        for line in text.split("\n"):
            bounds = repeated_lines.sentences(line)
            pieces.append([line[a:b] for a, b in zip(bounds, bounds[1:])])
        n = sum(map(len, pieces))
        for gone in range(1 << n):
            chosen = {i for i in range(n) if gone >> i & 1}
            left, number = [], 0
            for line in pieces:
                kept = [piece for i, piece in enumerate(line, number) if i not in chosen]
                number += len(line)
                if kept:
                    left.append("".join(kept))
            result, spans = repeated_lines.cut(text, chosen)
            assert result == "\n".join(left)
            assert len(result) == len(text) - sum(span["end"] - span["start"] for span in spans)
            assert all(one["end"] < other["start"] for one, other in zip(spans, spans[1:]))


def test_short_lines_and_lines_without_spaces_go_too(spark):
    lines = "All rights reserved.\n}\n\n他今天去了北京的图书馆。"
    table = spark.createDataFrame([(1, lines), (2, f"{lines}\n\nnew")], "doc_id long, text string")
    first, second = repeated_lines.remove_repeated_lines(table).orderBy("doc_id").collect()
    assert (first.text, second.text) == (lines, "\n\nnew")


def test_copied_sentences_go_from_within_a_longer_line(spark):
    passage = ". ".join(prose(seed, 12) for seed in range(40, 44)) + "."
    before, after = f"{prose(50, 9)}. ", f"{prose(51, 9)}."
    table = spark.createDataFrame([(1, passage), (2, f"{before}{passage} {after}")], "doc_id long, text string")
    first, second = repeated_lines.remove_repeated_lines(table).orderBy("doc_id").collect()
    assert (first.text, second.text) == (passage, before + after)
    assert [(span.start, span.end) for span in second.removed] == [(len(before), len(before) + len(passage) + 1)]


def test_near_copies_are_all_that_close_fingerprints_reach(documents, by_id):
    prints = {}
    for i, text in by_id.items():
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash.near_copies(documents).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_sources_come_near_their_targets(documents, by_id):
    totals, mix = mixing.mix_sources(documents)
    rows = totals.collect()
    assert {row.doc_id: row["size"] for row in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for i, text in by_id.items()}
    taken = defaultdict(int)
    for row in rows:
        assert 0 <= row.taken <= 3 * row["size"] and row.target <= 3 * row.source_size + 1e-6
        taken[row.source] += row.taken
    for row in rows:
        assert abs(taken[row.source] - row.target) <= max(3, 0.02 * row.target)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert sorted(map(tuple, mixing.mix_sources(documents)[0].collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert {i for (i,) in mix.select("doc_id").distinct().collect()} == {row.doc_id for row in rows if row.taken}


def test_token_files_give_back_all_ids_in_order(documents, by_id):
    tokenizer, at = Tokenizer.from_str(tokenizer_json()), 0
    found = {row.doc_id: row for row in token_files.token_checksums(*token_files.write_token_files(documents)).collect()}
    for i in sorted(by_id):
        ids = np.array([*tokenizer.encode(by_id[i], add_special_tokens=False).ids, 1], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)


def test_code_lengths_stay_under_the_limit_and_fill_the_code():
    counts = np.array([2**k for k in range(30)])
    lengths = token_files.code_lengths(counts, 6)
    assert lengths.max() == 6 and sum(2.0 ** -int(n) for n in lengths) == 1
    assert token_files.code_lengths(np.array([5, 1, 1]), 20).tolist() == [1, 2, 2]


@pytest.mark.parametrize("task_pieces", [1 << 16, 4])
def test_packed_pieces_fill_sequences_without_gaps(documents, by_id, task_pieces):
    rows = packing.pack(packing.cut_documents(documents), task_pieces=task_pieces).collect()
    tokenizer, sequences = Tokenizer.from_str(tokenizer_json()), defaultdict(list)
    for row in rows:
        ids = np.array([*tokenizer.encode(by_id[row.doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert row.start == 4096 * row.piece and row.length == min(4096, len(ids) - row.start)
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) <= 1.2 * sum(row.length for row in rows) / 4096 + 1


def test_neighbours_match_exact_search(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 12)).astype(np.float32)
    vectors[100:400] = vectors[100]
    odd = [(9001, None), (9002, [0.0] * 12), (9003, [float("nan")] + [1.0] * 11), (9004, [None] + [1.0] * 11), (9005, [1.0])]
    table = spark.createDataFrame([*((i, vector) for i, vector in enumerate(vectors.tolist())), *odd], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10, 1000).collect()
    scores, hits = vectors.astype(float) @ vectors.T.astype(float), 0
    assert Counter(row.query_id for row in found) == {i: 10 for i in range(0, 3000, 20)}
    for row in found:
        own = np.delete(scores[row.query_id], row.query_id)
        assert row.score == pytest.approx(scores[row.query_id, row.vec_id]) and row.vec_id != row.query_id
        hits += row.score >= np.sort(own)[-10] - 1e-9
    assert hits >= 0.9 * len(found)


def test_language_of_held_out_texts(spark):
    # Made-up words of two invented languages.
    rng = np.random.default_rng(5)
    make = lambda parts: " ".join("".join(rng.choice(parts, 3)) for _ in range(40))
    rows = [(i, make(["sch", "ung", "ei", "ver"]) if i % 2 else make(["ção", "nha", "os", "el"]), "xy"[i % 2]) for i in range(120)]
    found = language.held_out_languages(spark.createDataFrame([*rows, (500, "12 !", "x"), (501, None, None)], "doc_id long, text string, lang string"))
    got = {row.doc_id: row for row in found.collect()}
    assert all(got[i].lang_pred == lang and 0.5 <= got[i].score <= 1 for i, _, lang in rows if got[i].held_out)
    assert got[500].lang_pred == got[501].lang_pred == "und"


def test_term_counts_hold_only_the_terms_of_each_text():
    import pyarrow as pa

    terms = {"again": 0, "good": 1, "text": 2} | {f"other {i}": i for i in range(3, 4000)}
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["good text text", None, "Text good good good"], "quality": [1, 0, 1]})
    (counts,) = quality._term_counts([texts], terms)
    assert counts["places"].to_pylist() == [[0, 1, 2], [], [0, 1, 2]]
    assert counts["counts"].to_pylist() == [[1, 1, 1], [], [2, 1, 1]]


def test_quality_of_held_out_texts(spark):
    rows = [(i, prose(i, 80) if i % 3 else prose(i, 80).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(150)]
    table = spark.createDataFrame([*rows, (500, "", None), (501, None, None)], "doc_id long, text string, quality int")
    got = {row.doc_id: row for row in quality.held_out_quality(table.drop("quality"), table.select("doc_id", "quality")).collect()}
    assert all(got[i].predicted == label for i, _, label in rows if got[i].held_out)
    assert len(got) == 152 and 0 <= got[501].score <= 1


def test_all_of_a_long_word_counts():
    import pyarrow as pa

    # Made-up sentences without spaces, the same for their first 40 characters.
    start = "今天我们一起去图书馆看书然后回家吃饭" * 3
    texts = [start + "天气很好", start + "价格便宜"]
    terms = {term: i for i, term in enumerate(sorted({term for text in texts for term in quality.word_terms(text)}))}
    one, other = quality.TermCounter(terms)(pa.array(texts))
    assert one[terms["天气"]] == other[terms["便宜"]] == 1 and other[terms["天气"]] == one[terms["便宜"]] == 0


def test_the_sample_of_a_label_holds_its_lowest_hashes(spark):
    rows = spark.range(30000).selectExpr("id AS doc_id", "CASE WHEN id % 100 = 0 THEN 'few' WHEN id % 7 > 0 THEN 'many' END AS label")
    found = sampling.labelled_sample(rows, "label", 500).collect()
    hashed = rows.where("label IS NOT NULL").selectExpr("xxhash64(doc_id) AS h", "doc_id", "label").collect()
    for label in ("few", "many"):
        assert {row.doc_id for row in found if row.label == label} == {row.doc_id for row in sorted(row for row in hashed if row.label == label)[:500]}


def test_empty_tables_give_no_rows(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        repeated_bytes.remove_repeated_bytes(empty), exact_copies.exact_copies(empty), repeated_lines.remove_repeated_lines(empty), mixing.mix_sources(empty)[0],
        mixing.mixed_documents(empty), neighbours.nearest_neighbours(vectors, vectors), token_files.token_checksums(*token_files.write_token_files(empty)),
        simhash.near_copies(empty), language.held_out_languages(empty), quality.held_out_quality(empty, labels), packing.pack_documents(empty),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_whole_documents_come_near_their_targets_and_rows_of_one_text_go_together(spark):
    # Made-up documents: one source has most of all rows, some have no words, and one id comes twice.
    rows = [(i, f"{prose(i, 5 + i % 40)}", ("big", "big", "big", "small", None)[i % 5]) for i in range(6000)]
    rows += [(1, rows[1][1], "big"), (None, "no id", "big"), (6001, " \n", "big"), (6002, None, "small")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = Counter(tuple(row) for row in mixing.mixed_documents(documents).collect())
    assert {row for row in taken} <= {row for row in rows if (row[1] or "").strip()}
    sizes = Counter()
    for row in rows:
        sizes[row[2]] += len((row[1] or "").split())
    targets = {row.source: row.target for row in mixing.mix_sources(documents)[0].select("source", "target").distinct().collect()}
    for source, target in targets.items():
        words = sum(n * len(row[1].split()) for row, n in taken.items() if row[2] == source)
        assert abs(words - target) <= 0.04 * target
    assert max(taken.values()) <= 2 * mixing.MAX_EPOCHS and taken[rows[1]] % 2 == 0


def test_poor_documents_go_by_their_own_text(spark):
    good, poor = ("careful prose about bridges and rivers", "click here buy now cheap")
    texts = [f"{(good, poor)[i % 2]} {prose(i, 30) if i % 2 == 0 else 'offer win ' * 12}" for i in range(200)]
    rows = [(i if i < 190 else (None, 5)[i % 2], text, i) for i, text in enumerate(texts)] + [(900, None, -1), (901, "", -2)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(190)], "doc_id bigint, quality int")
    kept = quality.drop_poor_documents(documents, labels)
    assert kept.columns == documents.columns
    # Rows without an id, and those that share one, stay or go by what they say.
    assert {row.score for row in kept.collect()} == {-1, -2, *range(0, 200, 2)}


def test_words_encoded_together_have_the_ids_they_have_alone():
    import pyarrow as pa

    from phredflow.llm.tokens import WordEncoder

    texts = ["it's a café", "é É", "́ x", "a<|startoftext|>b it's", "x<|endoftext|>y 12345", "", "ß'll ＡＢ"]
    plain = Tokenizer.from_str(tokenizer_json())
    for some in (texts, texts[:3] + texts[4:]):
        ids, bounds = WordEncoder(tokenizer_json())(pa.array(some))
        expected = [plain.encode(text, add_special_tokens=False).ids + [1] for text in some]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected
