import random

import pytest
from pyspark.sql.functions import isnotnull, isnull, lit

from cardmart.llm import jobs
from cardmart.llm.corpus import read_corpus
from cardmart.llm.language_id import (
    fit_text_model,
    identify_page_languages,
    filter_by_language,
)
from cardmart.llm.training import held_out
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    collect_doc_ids,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import force_large_scale_plans, get_sample_folder

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on three languages in which the word "taxi" is equally frequent."""
    rng = random.Random(4)
    rows = [
        (
            0,
            generate_text(rng, 3000, language)
            .encode()[:12_000]
            .decode(errors="ignore"),
            f"{language}-XX",
        )
        for language in SYLLABLES
    ]
    ambiguous_rows = [(0, "taxi " * 50, language.upper()) for language in SYLLABLES]
    return fit_text_model(
        make_documents_df(
            spark, [*rows, *ambiguous_rows, (0, "abc", "unknown"), (0, "x")]
        )
    )


def test_text_only_accuracy_on_held_out_documents_and_pages(spark):
    folder = get_sample_folder("sf0.01")
    result_df = jobs.identify_languages(spark, folder)
    for id_column, table in (("doc_id", "documents"), ("page_id", "pages")):
        predictions_df = result_df.filter(isnotnull(id_column))
        held_out_df = predictions_df.filter(held_out() | isnull("doc_id"))
        assert predictions_df.count() == read_corpus(spark, folder, table).count()
        assert (
            held_out_df.selectExpr("avg(int(text_language = declared))").first()[0]
            > 0.98
        )


def test_each_metadata_signal_resolves_ambiguous_text(spark, model):
    rng = random.Random(1)
    finnish = [
        ("http://uutiset.example.net/", generate_text(rng, 40, "fi"), "fi")
        for _ in range(15)
    ]
    portuguese = [
        ("http://novas.example.net/", generate_text(rng, 40, "pt"), "pt")
        for _ in range(30)
    ]
    english = [("http://example.org/", generate_text(rng, 40), "en") for _ in range(50)]
    boilerplate = "<script>{0}</script><!-- {0} --><nav>{0}</nav>".format(
        generate_text(rng, 99)
    )
    cases = [
        (None, "taxi", "en"),
        ("not an address", "<HTML xml:lang='fi-FI'>taxi", "fi"),
        (None, '<meta http-equiv="Content-Language" content="pt">taxi', "pt"),
        ("https://user@loja.example.com.br:8080/a", "taxi", "pt"),
        ("http://UUTISET.example.net/a", "taxi", "fi"),
        ("http://unseen.example.net/a", "taxi", "pt"),
        ("http://unseen.net/a", "taxi", "pt"),
        (
            "http://example.org/",
            f"<html lang=en>{boilerplate}<p>{generate_text(rng, 30, 'fi')}",
            "fi",
        ),
        (
            "http://example.org/",
            "<html lang=en>совсем другой алфавит без перевода",
            "und",
        ),
        ("http://example.org/", "<html lang=en>1234 &amp; !!", "und"),
        ("http://example.org/", None, "und"),
        *finnish,
        *portuguese,
        *english,
    ]
    pages_df = spark.createDataFrame(
        [(n, *case[:2]) for n, case in enumerate(cases)], PAGES_SCHEMA
    )
    with force_large_scale_plans(spark, 3):
        actual = sorted(
            identify_page_languages(
                pages_df.withColumn("host", lit(1)), model
            ).collect()
        )
    assert model.languages == ("en", "fi", "pt")
    assert [row.language for row in actual] == [case[2] for case in cases]
    assert actual[0].confidence < 0.7 < actual[1].confidence < actual[7].confidence <= 1


def test_filter_drops_other_and_undetermined_languages(spark, model):
    rng = random.Random(2)
    mislabeled_rows = [
        (1, generate_text(rng, 30, "fi"), "en"),
        (2, generate_text(rng, 30, "pt"), "xx", "web"),
    ]
    docs_df = make_documents_df(
        spark, [*generate_edge_case_rows(rng), *mislabeled_rows]
    )
    filtered_df = filter_by_language(docs_df, model, ["en", "pt"])
    assert (
        collect_doc_ids(filtered_df) == [-6, -6, -5, -5, -4, 2, None]
        and filtered_df.dtypes == docs_df.dtypes
    )


def test_handles_empty_inputs(spark, model):
    empty_model = fit_text_model(make_documents_df(spark, []))
    assert identify_page_languages(
        spark.createDataFrame([], PAGES_SCHEMA), model
    ).isEmpty()
    assert (
        filter_by_language(make_documents_df(spark, [(1, "text")]), empty_model).count()
        == 1
    )
    page_df = spark.createDataFrame([(None, None, "text")], PAGES_SCHEMA)
    assert identify_page_languages(page_df, empty_model).first().language == "und"
