import pytest



@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: copies, nulls, empty and odd texts, repeated rows and extra columns."""
    prose = " ".join(f"word{i} of the {i * 7 % 31} sentence." for i in range(120))
    other = " ".join(f"andere{i} Wörter {i % 5}" for i in range(150)) + "."
    texts = [
        prose, prose, prose.replace("word60 ", "changed "), other, None, "", " \n\t ", "short text", "é中 　 'll 12'34  ",
        "a" * 5000, "x y " * 400, 'the token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" here', "menu | home | about | more\n" + prose[:900],
    ]
    rows = [(i, text, "en" if i % 2 else None, "src", 0, 1.5, True, "k") for i, text in enumerate(texts)]
    rows += [rows[3], (None, prose, "en", None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean, same string")


@pytest.fixture()
def texts(documents):
    return [(row.doc_id, row.text or "") for row in documents.collect()]


