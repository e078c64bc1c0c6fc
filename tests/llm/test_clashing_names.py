"""Operators that keep a table's columns give them back, whatever their names."""

from __future__ import annotations

import pytest

from trestle.llm.decontamination import remove_contaminated
from trestle.llm.languages import learn, predict_languages, vocabulary
from trestle.llm.near_duplicates import remove_near_duplicates
from trestle.llm.repeated_passages import remove_repeated_passages
from trestle.llm.toxicity import remove_toxic, train_toxicity

NAMES = (
    "_row row _rank _toxicity _words _removed _starts _spans _items _carried number anchors key a b set_id kept n_shingles component_id none "
    "minhashes root lang_pred score found swapped run start with.dot".split()
)


@pytest.fixture(scope="module")
def docs(spark):
    # Texts made up for the test.
    rows = [(name, i, f"text number {i} has words of its own", *range(i, i + len(NAMES))) for i, name in enumerate("xyz")]
    columns = ["lang string", "doc_id long", "text string", *[f"`{name}` long" for name in NAMES]]
    return spark.createDataFrame(rows, ", ".join(columns))


def test_columns_come_back(spark, docs):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int").limit(0)
    benchmark = spark.createDataFrame([("i", "quite other words")], "item_id string, text string")
    want = sorted(docs.collect())
    for kept in (
        remove_toxic(docs, train_toxicity(docs, labels)),
        remove_near_duplicates(docs),
        remove_contaminated(docs, benchmark),
    ):
        assert kept.columns == docs.columns and sorted(kept.collect()) == want
    for added, new in (
        (remove_repeated_passages(docs), ("_words", "_removed")),
        (predict_languages(docs, learn({"en": {b"text": 1}}, vocabulary())), ("lang_pred", "score")),
    ):
        others = [f"`{c}`" for c in docs.columns if c not in new]
        assert sorted(added.columns) == sorted(docs.columns)
        assert sorted(added.select(*others).collect()) == sorted(docs.select(*others).collect())
