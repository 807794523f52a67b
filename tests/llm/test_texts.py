"""Text operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiforge.llm import bpe, components, contamination, jobs, language, licenses, lines, private, similar, stages

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, node long"


def documents(spark, texts):
    """Documents with extra columns whose names clash with those the operators use."""
    return spark.createDataFrame([(at, text, "en", "s", len(text or ""), 7, 8) for at, text in enumerate(texts)], DOCS)


def words(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n)]


ODD = [None, "", " ", "a", "A a\n\na", "x" * 30_000, "don't <|endoftext|> É́ ΑΣ 1½\r\n\t 日本", "two words", "two words"]


def test_encoding_is_the_published_one_and_decodes(spark):
    vocabulary = jobs.word_vocabulary()
    published = Tokenizer.from_str(vocabulary)
    texts = [*ODD, " ".join(words(1, 500)), "İstanbul ǅ Ⱥ K '"]
    rows = bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        expected = published.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected
        assert row.decoded == published.decode(expected, skip_special_tokens=False)
    assert bpe.encode(documents(spark, []), vocabulary).count() == 0


def test_languages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = language.held_out(F.col("doc_id"))
    judged = language.identify(docs.where(held), language.fit_profiles(docs.where(~held)))
    assert judged.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language.identify(documents(spark, [None, "", "12 !? ½ ² ① Ⅷ", "the"]), {"en": ["t", "h", "e"], "fr": ["l", "a"]}).orderBy("doc_id").collect()
    assert [row.lang_pred for row in odd] == ["und", "und", "und", "en"]
    assert all(0 <= row.score <= 1 for row in odd)
    assert language.fit_profiles(documents(spark, [])) == {}


def test_rare_languages_are_learned_whole(spark):
    common = [(f"the {' '.join(words(at, 3))}", "en") for at in range(900)]
    rows = [*common, *[("same same", "en")] * 900, ("zzz qqq", "rare"), ("zzz xxx", "rare")]
    profiles = language.fit_profiles(spark.createDataFrame(rows, "text string, lang string"), fit_texts=50)
    assert {"q", "x", "z"} <= set(profiles["rare"])
    # A text that many rows copy counts once.
    assert profiles["en"].index("the") < 20 and "ame" not in profiles["en"][:20]


def test_texts_stay_where_no_language_is_known(spark):
    docs = documents(spark, ["some text", "12", None]).withColumn("lang", F.lit(None).cast("string"))
    assert [row.text for row in stages.keep_known_languages(spark, docs, "").collect()] == ["some text"]


def test_repeated_chunks_leave_later_documents(spark):
    passage = "\n".join(" ".join(words(at, 8)) for at in range(12))
    texts = [f"one\n{passage}\nend", f"other start\nof two\n{passage}", passage, None, "", "single", "single", f"{passage}\n\n"]
    rows = lines.remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].text == texts[0]
    assert [row.text for row in rows[3:7]] == texts[3:7]
    for row in (rows[1], rows[2], rows[7]):
        assert row.removed_chunks > 0 and len(row.text) < len(texts[row.doc_id]) / 2
    assert rows[1].text.startswith("other start")
    assert lines.remove_repeated_chunks(documents(spark, [])).count() == 0


def test_repeated_passages_leave_whole(spark):
    passages = [[" ".join(words(100 * n + at, 4)) for at in range(n)] for n in range(2, 12) for _ in range(3)]
    texts = ["\n".join([f"a{at}", *own, f"b{at}"]) for at, own in enumerate(passages)]
    texts += ["\n".join([f"c{at}", *own, f"d{at}"]) for at, own in enumerate(passages)] + ["\n".join(own) + "\n\n" for own in passages]
    rows = lines.remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    n = len(passages)
    assert [row.text for row in rows[n:]] == [f"c{at}\nd{at}" for at in range(n)] + [""] * n
    assert all(row.removed_chunks == 1 for row in rows[n:])


def test_lines_leave_exactly_where_an_earlier_document_has_their_passage(spark):
    rng = np.random.default_rng(5)
    texts = [["a", "b"], ["b", "c"], ["c", "d"], ["a", "b", "c", "d"], ["a", "c", "b", "d"]]
    # Each text has a line at most once; lines come from a small alphabet, so that many neighbours repeat.
    texts += [[f"l{x}" for x in rng.permutation(12)[:rng.integers(1, 9)]] for _ in range(60)]
    expected, seen = [], set()
    for own in texts:
        pairs = list(itertools.pairwise(own))
        gone = {at + side for at, pair in enumerate(pairs) if pair in seen for side in range(2)}
        expected.append([line for at, line in enumerate(own) if at not in gone])
        seen |= set(pairs)
    docs = documents(spark, ["\n".join(own) for own in texts]).withColumns({name: F.lit(1) for name in ("_id", "_own", "_removed", "key", "own", "removed")})
    left = lines.remove_repeated_chunks(docs).orderBy("doc_id").collect()
    assert [row.text.split() for row in left] == expected
    assert {row._removed for row in left} == {1}


def test_repeated_passages_of_odd_rows(spark):
    # One key with different texts, missing keys, runs of equal lines, and blank lines that many texts have.
    rows = [(1, "a\nb\nc"), (1, "x\ny\na\nb"), (None, "k\nl"), (2, "k\nl\nm"), (3, "r\nr\nr"), (4, "p\n\n\nq"), (5, "s\n\n\nt"), (6, "\n\nq")]
    left = lines.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(row.doc_id, row.text) for row in left.collect()} in (
        {*rows[:1], (1, "x\ny\n"), rows[2], (2, "m"), *rows[4:]}, {(1, "c"), *rows[1:3], (2, "m"), *rows[4:]})


def test_chunks_follow_the_content(spark):
    passage = [" ".join(words(at, 4)) for at in range(500, 540)]
    texts = ["\n".join(own) for own in (passage, ["a", "b", "c", *passage, "d"], ["e", *passage, "f", "g"])]
    found = [row.own for row in documents(spark, texts).orderBy("doc_id").select(lines.content_chunks(lines.compared_lines(F.col("text"))).alias("own")).collect()]
    for own, text in zip(found, texts, strict=True):
        assert all(chunk.piece == "\n".join(text.split("\n")[chunk.at:chunk.at + chunk.size]) and chunk.size > 1 for chunk in own)
    cuts = [{chunk.piece for chunk in own} for own in found]
    # Only chunks at the edges of the passage can differ.
    assert len(cuts[0]) > 8 and all(len(cuts[0] - own) <= 2 for own in cuts[1:])


def test_only_equal_bytes_leave(spark, monkeypatch):
    texts = ["a\nb\nc\nd", "e\nf\ng\nh", "x\na\nb\nc\nd"]
    monkeypatch.setattr(lines, "fingerprint", lambda piece: F.lit(1))
    assert [row.text for row in lines.remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()] == [*texts[:2], "x\n"]


def test_chunks_join_to_the_text(spark):
    docs = documents(spark, [*ODD[1:], "a\n\n\nb\r\nc\n"])
    assert docs.where(F.array_join(lines.chunks(F.col("text")), "") != F.col("text")).count() == 0


def brute_components(sets):
    component = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            component = [min(component[a], component[b]) if c in (component[a], component[b]) else c for c in component]
    return component


def test_similar_documents_match_all_pairs(spark):
    rng, texts = np.random.default_rng(5), [*ODD]
    for family in range(12):
        base = words(100 + family, int(rng.integers(3, 120)))
        for _ in range(8):
            edited = [word if rng.random() > 0.03 else "new" for word in base]
            texts.append(" ".join(edited[: len(edited) - int(rng.integers(0, 4))]))
    split = [re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) for text in texts]
    sets = [{tuple(own[at:at + 5]) for at in range(max(1, len(own) - 4))} if own else set() for own in split]
    rows = similar.similar_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.n_shingles for row in rows] == [len(own) for own in sets]
    assert [row.component_id for row in rows] == brute_components(sets)
    assert similar.similar_documents(documents(spark, [])).count() == 0


def test_stages_keep_rows_with_missing_and_repeated_ids(spark, tmp_path):
    one, other, third, item = (" ".join(words(at, 30)) for at in range(200, 204))
    rows = [(None, one), (1, other), (1, other), (1, f"{other} more"), (None, third), (2, one), (None, item), (3, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    left = stages.keep_one_of_similar(spark, docs, "")
    assert sorted(row.text for row in left.collect()) == sorted([one, other, third, item])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = stages.drop_benchmark_texts(spark, docs, str(tmp_path))
    assert sorted(row.text for row in clean.collect()) == sorted(text for _, text in rows if text != item)


def test_large_families_meet_block_by_block(spark, monkeypatch):
    members = spark.range(10).select(F.lit(1).alias("hub"), F.col("id").alias("node"))
    monkeypatch.setattr(similar, "BLOCK_MEMBERS", 3)
    cells = {}
    for row in similar.in_cells(members).collect():
        cells.setdefault(row.cell, set()).add(row.node)
    met = {pair for own in cells.values() for pair in itertools.combinations(sorted(own), 2)}
    assert met == set(itertools.combinations(range(10), 2))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(at, at + 1) for at in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    found = {row.node: row.component for row in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_contamination_matches_a_direct_search(spark):
    item = words(9, 30)
    texts = [*ODD, "start " + ", ".join(item[5:16]).upper() + " end", " ".join(item[:9]), " ".join(item) + " " + " ".join(item),
             "say four short words", " ".join([*item[:5], "gap", *item[5:12]])]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "four short words"), (3, None), (10, " ".join(item)), (4, "")], "item_id long, text string")
    rows = contamination.contaminated_words(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(row.n_hit, row.n_items) for row in rows[len(ODD):]] == [(11, 2), (0, 0), (60, 2), (3, 1), (0, 0)]
    assert all(row.n_hit == 0 and not row.contaminated for row in rows[:len(ODD)])
    assert contamination.contaminated_words(documents(spark, texts), benchmark.limit(0)).where("contaminated").count() == 0


def test_contamination_of_repeated_and_missing_ids(spark, tmp_path):
    item = " ".join(words(9, 12))
    rows = [(1, item), (1, "clean"), (1, item), (None, item), (None, None), (2, f"x {item}")]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    for own in (docs, spark.read.parquet(str(tmp_path / "docs"))):
        found = contamination.contaminated_words(own, benchmark).select("doc_id", "n_words", "n_hit").collect()
        assert sorted(map(tuple, found), key=str) == sorted([(1, 12, 12), (1, 1, 0), (1, 12, 12), (None, 12, 12), (None, 0, 0), (2, 13, 12)], key=str)


def test_the_pipeline_leaves_clean_documents_and_no_other_tables(spark, tmp_path):
    import corpus_pipeline
    from kpiforge.session import checkpoint_root
    one, other, item = (" ".join(words(at, 40)) for at in (300, 301, 302))
    passage = "\n".join(" ".join(words(at, 6)) for at in range(310, 330))
    texts = [one, one, f"{one} more", f"{other}\n{passage}\n", f"{passage}\n{' '.join(words(303, 90))}", f"see {item}", None, "12 !", "x y " * 20_000]
    docs = documents(spark, texts).withColumn("row", F.lit("own"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "kpiforge-stored")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    left = corpus_pipeline.run(spark, str(tmp_path))
    assert left.columns == [*docs.columns, "token_ids", "n_tokens"]
    rows = {row.doc_id: row for row in left.collect()}
    assert len(rows.keys() & {0, 1, 2}) == 1 and sorted(rows)[1:] == [3, 4, 8] and rows[3].text == texts[3] and rows[4].text == texts[4][len(passage) + 1:]
    assert rows[8].n_chars == len(texts[8]) and all(row.n_tokens > 0 for row in rows.values())
    assert len(set(os.listdir(folder)) - before) == len(corpus_pipeline.STAGES)


def test_licences_by_canonical_text(spark):
    mit = next(text for text in licenses.KNOWN_TEXTS["MIT"] if text.startswith("MIT License"))
    texts = [mit.upper().replace("\n", "  "), mit.replace("<year>", "2020").replace("LIABLE", "Liable"), "Text.\n released under the MIT LICENCE!\nMore.",
             "We talk of the MIT License here.", None, ""]
    rows = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.license for row in rows] == ["MIT", "MIT", None, None, None, None]
    assert [row.notices for row in rows[2:]] == [["MIT"], [], [], []]


def test_whole_licences_at_any_width(spark):
    names, texts = [], []
    for name, known in licenses.KNOWN_TEXTS.items():
        # An invented owner stands for the placeholders.
        whole = re.sub(r"<year> <[\w ]+>", "2021-2023 Ann Example and others", max(known, key=len))
        for width in (60, 70, 79, 100, 120, 10**6):
            names.append(name)
            texts.append(textwrap.fill(whole, width))
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(names)
    rows = licenses.scan_licenses(documents(spark, [*texts, "Text.\nReleased under CC0"])).orderBy("doc_id").collect()
    assert [row.license for row in rows] == [*names, None]
    assert rows[-1].notices == ["CC0-1.0"]


@pytest.mark.parametrize("key", ["one", "two"])
def test_pseudonyms_keep_format_and_stay_linked(spark, key):
    # Invented numbers: a card with a right check digit, the same with a wrong one, and others of each format.
    texts = ["Card 4111 1111 1111 1111, 4111111111111111.", "4111111111111111 and 4111111111111112", "+1 (017) 555-7713 on 2024-02-29 at 10.0.0.255",
             "ann.b@mail.example.org", None, "", "version 1.2.3, 2024-02-31, 300.1.1.1"]
    rows = [row.text for row in private.pseudonymise(documents(spark, texts), key).orderBy("doc_id").collect()]
    first, second = re.findall(r"\d{16}", rows[0].replace(" ", "")), rows[1].split()
    assert first[0] == first[1] == second[0] != "4111111111111111" and second[2] == "4111111111111112"
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} on \d{4}-\d\d-\d\d at (\d{1,3}\.){3}\d{1,3}", rows[2]) and rows[2] != texts[2]
    assert "ann" not in rows[3] and rows[4:] == [None, "", texts[6]]


def test_pseudonyms_of_many_formats(spark):
    # Invented or documentation values; each stands in a sentence whose words stay.
    values = {
        "+1 415-555-0132": r"\+1 \d{3}-\d{3}-\d{4}", "(415) 555-0132": r"\(\d{3}\) \d{3}-\d{4}", "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
        "3782 822463 10005": r"\d{4} \d{6} \d{5}", "378282246310005": r"\d{15}", "31/12/1999": r"\d\d/\d\d/\d{4}", "12/31/1999": r"\d\d/\d\d/\d{4}",
        "31.12.1999": r"\d\d\.\d\d\.\d{4}", "1999/12/31": r"\d{4}/\d\d/\d\d", "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
        "GB82WEST12345698765432": r"GB\d\dWEST\d{14}", "2001:db8::8a2e:370:7334": r"([0-9a-f]{4}:){7}[0-9a-f]{4}",
    }
    wrong = ["378282246310006", "DE88 3704 0044 0532 0130 00", "31/31/1999", "+33 1 23", "12:30:45", "std::dec"]
    texts = [f"Call {value} AND go." for value in [*values, *wrong]]
    rows = private.pseudonymise(documents(spark, texts), "k").orderBy("doc_id").collect()
    for (value, form), row in zip(values.items(), rows):
        assert re.fullmatch(f"Call {form} AND go\\.", row.text) and value not in row.text and row.n_private == 1, (value, row.text)
    assert [row.text for row in rows[len(values):]] == texts[len(values):]
    numbers = [re.sub(r"\D", "", row.text) for row in rows]
    assert numbers[0] == "1" + numbers[1] and numbers[3] == numbers[4] and int(rows[6].text[8:10]) > 12
    account = rows[9].text[5:-8].replace(" ", "")
    assert int("".join(str(int(mark, 36)) for mark in account[4:] + account[:4])) % 97 == 1


def test_the_permutation_hits_every_value_once(spark):
    pairs = spark.range(27 * 11).select(private.feistel(F.floor(F.col("id") / 11), F.col("id") % 11, 27, 11, "k", "test").alias("to"))
    assert pairs.distinct().count() == 27 * 11
    assert pairs.where("to.left between 0 and 26 and to.right between 0 and 10").count() == 27 * 11
