"""Benchmark items planted in documents.  Questions and texts are made up for the tests."""

from carteira.llm import decontamination
from carteira.llm.queries import benchmark_leaks

ITEM = ("A train leaves the old station with 120 people on board and Maria counts 35 km until the next stop, where "
        "45 people get off while Maria stays; how many people are still on the train?")
NEW = (ITEM.replace("120", "340").replace("35", "81").replace("45", "77").replace("Maria", "Pedro").replace("km", "miles"))
MIXED = NEW.replace("Pedro stays", "Olga stays")
FILLER = "some words that stand before and after the question in the page without any meaning at all. "


def find(spark, texts, items):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, at int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r for r in decontamination.find_benchmark_items(docs, bench).collect()}


def test_copies_and_new_values_are_found_and_mixed_values_are_not(spark):
    texts = [FILLER + ITEM + " " + FILLER, FILLER + NEW, FILLER * 50, None, "", ITEM.lower(), MIXED]
    found = find(spark, texts, [ITEM, ITEM, None, "", "too short"])
    assert {k for k in found if k[0] < 6} == {(0, 0), (0, 1), (1, 0), (1, 1), (5, 0), (5, 1)}
    assert not found[0, 0]["other_values"] and found[1, 0]["other_values"]
    assert found[0, 0]["at"] == len(FILLER.split())
    assert found[0, 0]["n_words"] == len(ITEM.split())
    assert (6, 0) not in found or found[6, 0]["n_words"] < len(ITEM.split())


def test_verbatim_words_count_beside_an_edited_name(spark):
    item = f"There Maria walks home. {FILLER * 3}In the evening Maria sleeps."
    found = find(spark, [item.replace("Maria sleeps", "Olga sleeps")], [item])
    assert found[0, 0]["n_words"] >= 50 and not found[0, 0]["other_values"]


def test_capitals_at_the_start_of_sentences_and_short_items(spark):
    asked = "What is the name of the longest river in Europe?"
    apples = "Tom has 5 apples. Anna has 3 apples. Tom gives Anna 2 apples. How many apples does Tom have now?"
    other = apples.replace("Tom", "Eva").replace("Anna", "Paul").replace("5", "9").replace("3", "7").replace("2", "4")
    short, single = "Who painted Guernica?", "Photosynthesis?"
    texts = [f"Exercise {asked} {FILLER}", FILLER + other, f"{FILLER}Quiz {short} {FILLER}", "Who painted it? Guernica",
             f"about photosynthesis {FILLER}", FILLER]
    found = find(spark, texts, [asked, apples, short, single, "?!"])
    assert set(found) == {(0, 0), (1, 1), (2, 2), (4, 3)}
    assert found[1, 1]["other_values"] and found[2, 2]["n_words"] == 3


def test_names_and_numbers_of_several_words_are_one_value(spark):
    asked = "Yesterday the teacher asked Anna for 12 red pencils and gave Anna 3 blue ones back after the long lesson."
    new = asked.replace("Anna", "Mary Ann Lee").replace("12", "1 200")
    mixed = asked.replace("asked Anna", "asked Mary Ann").replace("gave Anna", "gave Olga Maria")
    texts = [FILLER + new + " " + FILLER, FILLER + mixed, FILLER + asked, FILLER]
    found = find(spark, texts, [asked, new])
    assert set(found) == {(0, 0), (0, 1), (2, 0), (2, 1)}
    assert [found[key]["other_values"] for key in sorted(found)] == [True, False, False, True]
    assert {r["at"] for r in found.values()} == {len(FILLER.split())}


def test_empty_tables(spark):
    assert find(spark, [ITEM], []) == {} == find(spark, [], [ITEM])


def test_whole_items_in_the_documents(spark, sf001):
    docs = {r["doc_id"]: " ".join((r["text"] or "").split()) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = {r["item_id"]: " ".join((r["text"] or "").split()) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    expected = {(d, i) for d, t in docs.items() for i, b in items.items() if b and b in t}
    assert expected and {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(spark, sf001).collect()} == expected


def test_items_with_equal_text_are_all_reported(spark):
    text = "A made-up question asks how many words a sentence like this one has when read aloud twice?"
    items = spark.createDataFrame([("q1", text), ("q2", text), ("q2", text), ("q3", text.replace("twice", "thrice in a row"))],
                                  "item_id string, text string")
    docs = spark.createDataFrame([(7, f"Well. {text} So it goes."), (8, "Nothing of it.")], "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(7, "q1"), (7, "q2"), (7, "q3")]
