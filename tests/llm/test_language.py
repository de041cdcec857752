import pytest
from pyspark.sql.functions import avg, col, expr, lit

from ringtally.llm import queries
from ringtally.llm.language import identify_languages, train_text_model
from ringtally.llm.tables import read_documents
from tests.llm.corpus import (
    ENGLISH_SYLLABLES,
    GERMAN_SYLLABLES,
    SPANISH_SYLLABLES,
    TextGenerator,
    documents,
    table,
)

SYLLABLES = {"de": GERMAN_SYLLABLES, "en": ENGLISH_SYLLABLES, "es": SPANISH_SYLLABLES}


def generate_text(lang, seed):
    return TextGenerator(seed, SYLLABLES[lang]).text(60)


def make_pages_df(spark, rows):
    return table(
        spark,
        rows,
        page_id="string",
        url="string",
        text="string",
        declared_lang="string",
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return train_text_model(
        documents(spark, [*rows, (None, None, "en"), (1, "text", None)])
    )


@pytest.fixture(scope="module")
def verdicts(spark, model):
    hosts = {
        "a.news.example": ("en", 60),
        "shop.firma.example": ("de", 20),
        "es.firma.example": ("es", 12),
        "www.tienda.co.uk": ("es", 12),
    }
    crawled_pages = [
        ("crawl", f"https://{host}/{i}", generate_text(lang, 100 + i), lang)
        for host, (lang, count) in hosts.items()
        for i in range(count)
    ]
    cases = [
        ("host", "http://user@ES.firma.example:8080/x", "12345", None),
        ("domain", "https://new.firma.example/", "", None),
        ("suffix", "https://unseen.de/", None, None),
        ("registry", "https://other.co.uk/", None, None),
        ("markup", "https://unseen.test/", None, " ES-mx"),
        ("unknown markup", "https://shop.firma.example/", None, "tlh"),
        (
            "text",
            "https://a.news.example/",
            TextGenerator(1, GERMAN_SYLLABLES).text(30_000),
            "en",
        ),
        ("nothing", None, None, None),
        ("no address", "???", generate_text("es", 1), None),
    ]
    result = identify_languages(
        make_pages_df(spark, crawled_pages + cases), model
    ).collect()
    assert len(result) == len(crawled_pages) + len(cases)
    return {row.page_id: row for row in result}


@pytest.mark.parametrize(
    ("case", "lang"),
    [
        ("host", "es"),
        ("domain", "de"),
        ("suffix", "de"),
        ("markup", "es"),
        ("unknown markup", "de"),
        ("text", "de"),
        ("nothing", "en"),
        ("no address", "es"),
    ],
)
def test_predicts_language_from_strongest_signal(verdicts, case, lang):
    assert verdicts[case].lang == lang


def test_confidence_increases_with_signal_strength(verdicts):
    confidences = [verdicts[case].confidence for case in ("nothing", "host", "text")]
    assert 1 / 3 < confidences[0] < confidences[1] < confidences[2] <= 1
    assert verdicts["registry"].confidence < verdicts["host"].confidence
    assert verdicts["host"].text_lang is None


def test_page_is_excluded_from_its_own_prior(spark, model):
    single_page = make_pages_df(
        spark, [("only", "https://one.example/", generate_text("es", 1), None)]
    )
    (row,) = identify_languages(single_page, model).collect()
    assert (row.lang, row.host_lang) == ("es", "de")


def test_handles_empty_tables(spark, model):
    assert identify_languages(make_pages_df(spark, []), model).collect() == []
    untrained_model = train_text_model(documents(spark, []))
    (row,) = identify_languages(
        make_pages_df(spark, [("a", None, "text", "en")]), untrained_model
    ).collect()
    assert (row.lang, row.confidence) == (None, None)


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train_text_model(
            documents(spark, [(i, "text", str(i)) for i in range(3)]), max_languages=2
        )


def test_text_only_accuracy_on_held_out_set(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    null_string = lit(None).cast("string")
    held_out = docs.filter("doc_id % 4 = 0").select(
        col("lang").alias("page_id"),
        "text",
        null_string.alias("url"),
        null_string.alias("declared_lang"),
    )
    result = identify_languages(
        held_out, train_text_model(docs.filter("doc_id % 4 <> 0"))
    )
    assert result.agg(avg(expr("int(lang = page_id)"))).first()[0] >= 0.97


def test_query_accuracy_on_sample_pages(spark, sample_dir):
    result = queries.page_languages(spark, sample_dir)
    assert result.agg(avg(expr("int(lang = declared_lang)"))).first()[0] >= 0.95
