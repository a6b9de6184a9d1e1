import pytest
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from nthwise.ml import TermHasher, TextTokenizer
from nthwise.ml.text import text_classifier
from tests.helpers import assert_rows, column, table

TOKENIZER_CASES = [
    ("Baby Panda’s toy Panda", ["baby", "panda’s", "toy", "panda"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a \t\n", ["a"]),
    ("a\x0bb\fc\r\nd", ["a", "b", "c", "", "d"]),
    ("a b　c\x1fd ", ["a b　c\x1fd "]),
    ("İ ΟΔΟΣ", ["i̇", "οδος"]),
    ("", [""]),
    ("  ", []),
    (None, None),
]


def test_tokenizer_lowercases_and_splits_text(spark):
    texts = column(spark, [text for text, _ in TOKENIZER_CASES], "string")
    assert_rows(
        TextTokenizer(inputCol="v", outputCol="tokens").transform(texts),
        TOKENIZER_CASES,
    )


def test_tokenizer_matches_spark_ml(spark, data_root):
    listings = spark.read.parquet(
        str(data_root / "sf0.01" / "listings.parquet")
    ).filter("name IS NOT NULL")
    tokenized = TextTokenizer(inputCol="name", outputCol="ours").transform(listings)
    assert_rows(
        Tokenizer(inputCol="name", outputCol="theirs")
        .transform(tokenized)
        .filter("ours != theirs"),
        [],
    )


def test_hashed_term_frequencies(spark):
    tokens = column(
        spark, [["panda", "", "panda’s", "panda"], [], None], "array<string>"
    )
    vector = F.unwrap_udt("terms")
    assert_rows(
        TermHasher(inputCol="v", outputCol="terms")
        .transform(tokens)
        .select(vector["indices"], vector["values"]),
        [([198555, 216292, 249180], [2, 1, 1]), ([], []), (None, None)],
    )


def test_saved_pipeline_classifies_new_raw_text(spark, tmp_path):
    headlines = [
        ("Sleepy otter", 0),
        ("otter pup", 0),
        ("loud parrot", 2),
        ("Parrot chick", 2),
        (None, 1),
        ("x", None),
    ]
    pipeline = text_classifier("name", "kind", handle_invalid="skip")
    pipeline.fit(table(spark, "name string, kind int", headlines)).save(
        str(tmp_path / "chain")
    )
    test_df = table(
        spark, "name string", [("OTTER otter",), ("green parrot",), (None,)]
    )
    predictions = PipelineModel.load(str(tmp_path / "chain")).transform(test_df)
    assert_rows(
        predictions.select("name", "prediction"),
        [("OTTER otter", 0), ("green parrot", 2), (None, None)],
    )


def test_tokenizer_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        texts = column(spark, ["BIG IBIS é"], "string")
        tokens = (
            TextTokenizer()
            .setInputCol("v")
            .setOutputCol("tokens")
            .transform(texts)
            .select("tokens")
        )
        assert texts.select(F.lower("v")).first()[0] == "bıg ıbıs é"
        assert tokens.first()[0] == ["big", "ibis", "é"] and tokens.dtypes == [
            ("tokens", "array<string>")
        ]
    finally:
        locale_class.setDefault(original_locale)


def test_large_label_fails_fit_unless_max_label_allows_it(spark):
    df = table(
        spark,
        "name string, kind int",
        [("otter", 0), ("otter pup", 0), ("parrot", 100), ("a parrot", 100)],
    )
    with pytest.raises(PySparkException, match="bad_label"):
        text_classifier("name", "kind").fit(df)
    predictions = text_classifier("name", "kind", max_label=100).fit(df).transform(df)
    assert_rows(predictions.select("kind", "prediction"), [(0, 0), (100, 100)] * 2)


def test_term_hasher_setters(spark):
    hasher = (
        TermHasher()
        .setInputCol("v")
        .setOutputCol("terms")
        .setNumFeatures(1)
        .setBinary(True)
    )
    assert hasher.transform(
        column(spark, [["a", "b"]], "array<string>")
    ).first().terms.toArray().tolist() == [1]
