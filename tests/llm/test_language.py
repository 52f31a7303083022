"""Test language identification on held-out documents and texts with no clear language."""

import random

import pytest

from spokehouse.llm.language import LanguageModel
from spokehouse.llm.queries import predicted_languages, read_table
from spokehouse.operators.frames import literal_rows
from tests.llm.corpora import make_documents_df, add_conflicting_columns

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu ren sha vo pi".split(),
    "bb": "sch ung ter ein wald ück ber ig".split(),
    "cc": "пре мо ст ва ник до ль ра".split(),
}


def generate_language_text(rng, lang, num_words):
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_labelled_df(spark, rows):
    return add_conflicting_columns(
        literal_rows(spark, rows, "lang string, text string")
    )


def predict_languages(spark, model, texts):
    predictions_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.identify("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    rows = [
        (lang, generate_language_text(rng, lang, 80))
        for lang in SYLLABLES
        for _ in range(60)
    ]
    return [*rows, (None, "unlabelled"), ("dd", None), ("ee", "123 !?")]


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions_df = predicted_languages(spark, medium_dir)
    rows = predictions_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    ).collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert 0.2 < len(is_correct) / len(rows) < 0.3 and sum(is_correct) >= 0.98 * len(
        is_correct
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert sum(row.rejected for row in rows if row.n_chars > 300) <= 0.005 * len(rows)


def test_accepts_identifiable_texts_and_rejects_others(spark, examples):
    rng = random.Random(1)
    model = LanguageModel.fit(make_labelled_df(spark, examples))
    assert sorted(model.dictionaries) == ["aa", "bb", "cc"]
    misleading_start = (
        generate_language_text(rng, "bb", 2000)
        + " "
        + generate_language_text(rng, "cc", 100_000)
    )
    plain = generate_language_text(rng, "aa", 30)
    uppercase = generate_language_text(rng, "bb", 30).upper().replace(" ", "!! ")
    identifiable = [plain, uppercase, misleading_start]
    actual = predict_languages(
        spark, model, [*identifiable, "xqz jjj fqx", None, "", "12 + 3 €"]
    )
    assert [(row.lang, row.rejected) for row in actual[:3]] == [
        (lang, False) for lang in SYLLABLES
    ]
    assert actual[3] == ("aa", 0, True)
    assert actual[4:] == [("und", 0, True)] * 3
    assert predict_languages(spark, model, []) == []


def test_model_size_is_bounded_and_fit_ignores_duplicates_and_order(spark, examples):
    options = {"sample_size": 8, "excerpt_length": 50}
    model = LanguageModel.fit(make_labelled_df(spark, examples), **options)
    assert (
        max(len(content.decode()) for content in model.dictionaries.values()) <= 8 * 51
    )
    shuffled_df = make_labelled_df(
        spark, examples[::-1] + examples[:1] * 500
    ).repartition(5)
    assert LanguageModel.fit(shuffled_df, **options) == model
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(make_labelled_df(spark, examples), max_languages=2)


def test_single_language_and_empty_models(spark, examples):
    texts = [generate_language_text(random.Random(2), "aa", 30), "xqz jjj fqx"]
    predictions = predict_languages(
        spark, LanguageModel.fit(make_labelled_df(spark, examples[:60])), texts
    )
    assert [(row.lang, row.rejected) for row in predictions] == [
        ("aa", False),
        ("aa", True),
    ]
    empty_model = LanguageModel.fit(make_labelled_df(spark, []))
    assert predict_languages(spark, empty_model, texts) == [("und", 0, True)] * 2


def test_handles_language_with_no_letters_in_excerpts(spark, examples):
    model = LanguageModel.fit(
        make_labelled_df(spark, [*examples, ("zz", "x" + "1" * 5000)])
    )
    assert model.dictionaries["zz"] == b""
    assert (
        predict_languages(
            spark, model, [generate_language_text(random.Random(3), "bb", 30)]
        )[0].lang
        == "bb"
    )
