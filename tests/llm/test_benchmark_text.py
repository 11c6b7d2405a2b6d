"""Benchmark questions in documents, on questions and texts made up for the tests."""

import random

import pytest

from jamcast.llm.decontamination import WINDOW_TERMS, drop_contaminated, find_contamination

BENCHMARK = "item_id long, text string"
DOCUMENTS = "doc_id long, text string"


def found(spark, items, texts):
    rows = find_contamination(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS), spark.createDataFrame(list(enumerate(items)), BENCHMARK))
    return {(r["doc_id"], r["item_id"]) for r in rows.collect()}


def test_number_words(spark):
    item = "A farmer packs 12 crates with 5 melons and sells 225 more today."
    texts = [item.replace("12", "twelve").replace("5 melons", "five melons").replace("225", "two hundred twenty-five"),
             item.replace("12", "Nineteen").replace("225", "3 thousand"),
             item.replace("12", "five")]
    # The last one has one number for two different ones of the question.
    assert found(spark, [item], texts) == {(0, 0), (1, 0)}


def test_lists_of_numbers_may_differ_in_one(spark):
    item = "Sort: 31, 8, 77, 15, 92, 4, 63, 58, 26, 49, 12, 85"
    texts = [item.replace("63", "64"), "Scores: 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", item.replace("63", "64").replace("8,", "9,").replace("26", "27")]
    assert found(spark, [item], texts) == {(0, 0)}


def test_short_questions_with_other_values(spark):
    texts = ["Well. How many eggs fit into 7 boxes? Many.", "How many eggs fit?", "Anna wrote: how many eggs fit into nine boxes"]
    assert found(spark, ["How many eggs fit into 4 boxes?"], texts) == {(0, 0), (2, 0)}


def test_an_instruction_alone_is_no_question(spark):
    instruction = "Read the following question with care and choose the one best answer from the list given below."
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    items = [f"{instruction} {' '.join(rng.sample(words, 15))}?" for _ in range(8)]
    assert found(spark, items, [f"Worksheet. {instruction} Good luck to all.", f"So: {items[3]}"]) == {(1, 3)}
    # Questions that differ in their values only are one question, and found with yet other values.
    variants = [f"{name} buys {n} green apples and then gives half of them to a good friend at school." for n, name in enumerate(("Tom", "Ida", "Max", "Eva"), 3)]
    assert found(spark, variants, ["Then " + variants[0].replace("Tom", "Kim").replace("3", "70")]) == {(0, 0)}


def test_rows_are_judged_by_their_own_text(spark):
    item = "Which of the two rivers that meet below the old mill carries more water in a dry summer?"
    rows = [(None, item, 1), (None, "Clean.", 2), (5, item, 3), (5, "Clean too.", 4), (6, None, 5), (7, "", 6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, found_id int")
    benchmark = spark.createDataFrame([(None, item), (None, None), (3, "")], BENCHMARK)
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and sorted(r["found_id"] for r in kept.collect()) == [2, 4, 5, 6]
    assert {r["doc_id"] for r in find_contamination(documents, benchmark).collect()} == {None, 5}


def test_empty_tables(spark):
    full, none = spark.createDataFrame([(1, "some text here")], DOCUMENTS), spark.createDataFrame([], DOCUMENTS)
    assert find_contamination(none, full.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert drop_contaminated(full, spark.createDataFrame([], BENCHMARK)).count() == 1


@pytest.mark.parametrize("seed", [1, 2])
def test_plain_windows_equal_comparing_all(spark, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("klmnoprst", k=rng.randint(2, 7))) for _ in range(250)]
    items = [[rng.choice(words) for _ in range(rng.randint(5, 40))] for _ in range(30)]
    texts = []
    for _ in range(80):
        item = rng.choice(items)
        low = rng.randrange(len(item))
        texts.append([rng.choice(words) for _ in range(20)] + item[low:low + rng.randint(3, 30)] + [rng.choice(words) for _ in range(20)])

    def runs(terms, length):
        return {tuple(terms[i:i + length]) for i in range(len(terms) - length + 1)}

    expected = {d for d, text in enumerate(texts) if any(runs(text, n) & runs(item, n) for item in items for n in [min(len(item), WINDOW_TERMS)])}
    assert {d for d, _ in found(spark, [" ".join(i) for i in items], [" ".join(t) for t in texts])} == expected
