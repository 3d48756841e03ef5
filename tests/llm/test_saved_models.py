"""Test that models produce the same scores after a save/load round trip."""

import pytest

from lessonledger.llm import language_model, quality_classifier
from lessonledger.llm.log_bilinear import ModelShape
from tests.llm.corpora import documents, edge_case_rows, generate_prose
from tests.support.frames import row_multiset

CORPUS = [(n, generate_prose(n, 40)) for n in range(30)] + edge_case_rows()


def test_saved_language_model_is_self_contained(spark, tmp_path):
    docs = documents(spark, CORPUS)
    model_dir = str(tmp_path)
    model = language_model.train_language_model(docs, ModelShape(2, 8, 4, 5), rounds=1)
    language_model.save_language_model(spark, model, model_dir)
    loaded = language_model.load_language_model(spark, model_dir)
    assert all(model_dir in path for path in loaded.vocabulary.inputFiles())
    assert row_multiset(language_model.score(docs, loaded)) == row_multiset(
        language_model.score(docs, model)
    )


def test_loads_latest_saved_classifier(spark, tmp_path):
    docs = documents(spark, CORPUS)
    model_dir = str(tmp_path)
    for training_docs in (docs.limit(0), docs):
        classifier = quality_classifier.train_classifier(training_docs)
        quality_classifier.save_classifier(spark, classifier, model_dir)
    loaded = quality_classifier.load_classifier(spark, model_dir)
    expected, actual = (
        quality_classifier.classify(docs, model) for model in (classifier, loaded)
    )
    assert row_multiset(expected) == row_multiset(actual)


@pytest.mark.parametrize(
    "load", [language_model.load_language_model, quality_classifier.load_classifier]
)
def test_load_raises_when_model_is_missing(spark, tmp_path, load):
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path))
