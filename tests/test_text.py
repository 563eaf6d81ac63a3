import pytest
from column_cases import column_values

from recordsmith.functions import text
from recordsmith.plans.applications import clean_course, employment_flag


def test_title_case_examples(spark):
    got = column_values(spark, ["RUA DAS FLORES", "d'ávila são-joão 3m", " centro ", None, ""], text.title_case)
    assert got == ["Rua Das Flores", "D'Ávila São-João 3M", " Centro ", None, ""]


def test_title_case_matches_python(spark):
    samples = ["ßtraße", "o'neil mc-donald 2nd", "ÉCOLE normale", "x²y", "ǅemal", "ΣΑΣ", "tab\there",
               "3rd-party", "àçõ üñ", "mcdonald's", "  ", "a1b2c3", "Á-Á'Á"]
    got = column_values(spark, samples, text.title_case)
    assert got == [s.lower().title() for s in samples]


def test_upper_and_sentence_case(spark):
    assert column_values(spark, ["ssp/sp"], text.upper_case) == ["SSP/SP"]
    assert column_values(spark, ["ESTADOS UNIDOS", "brasil", "", None], text.sentence_case) == [
        "Estados unidos", "Brasil", "", None]


def test_normalize_key_strips_unicode_space(spark):
    assert column_values(spark, ["\t SIM ", " nao ", " a b "], text.normalize_key) == ["sim", "nao", "a b"]


def test_strip_chars(spark):
    assert column_values(spark, ["000.111.222-33", "01310-100", " 12.3 ab", None], text.strip_chars) == [
        "00011122233", "01310100", " 123 ab", None]


@pytest.mark.parametrize("raw,expected", [
    ("1310100", "01310100"), ("1310100.0", "01310100"), ("123456789", "123456789"),
    ("01310-100", None), (None, None), (" 1310100 ", "01310100"), ("01310100", "01310100"),
    ("abc", None), ("1310100.5", None), ("0", "00000000"),
])
def test_zero_pad(spark, raw, expected):
    assert column_values(spark, [raw], lambda c: text.zero_pad(c, 8)) == [expected]


def test_zero_pad_matches_zfill(spark):
    samples = ["5", "-5", "+7", "0012", "123456789012", "-0"]
    got = column_values(spark, samples, lambda c: text.zero_pad(c, 8))
    assert got == [str(int(s)).zfill(8) for s in samples]


def test_repair_mojibake(spark):
    # Garbled samples made up for the test: UTF-8 text decoded as Latin-1.
    samples = ["AdministraÃ§Ã£o", "CiÃªncia", "SaÃºde", "matemÃ¡tica", "SÃO PAULO", "plain", None,
               "FÃ­sica"]
    got = column_values(spark, samples, text.repair_mojibake)
    assert got == ["Administração", "Ciência", "Saúde", "matemática", "SíO PAULO", "plain", None,
                   "Fí­sica"]


def test_repair_mojibake_array_and_json(spark):
    df = spark.createDataFrame([(["AdministraÃ§Ã£o", None, "ok"],)], "a array<string>")
    assert df.select(text.repair_mojibake_array("a")).first()[0] == ["Administração", None, "ok"]
    doc = spark.createDataFrame([('["AdministraÃ§Ã£o",["CiÃªncia",1,null],true]',)], "j string")
    assert doc.select(text.repair_mojibake_json("j")).first()[0] == '["Administração",["Ciência",1,null],true]'


@pytest.mark.parametrize("raw,expected", [
    (" ADM ", "Administração"),
    ("adm.", "Administração."),
    ("gestao de rh", "Gestão De Recursos Humanos"),
    ("ads", "Análise E Desenvolvimento De Sistemas"),
    ("ed. fisica", "Educação Física"),
    ("eng. mec^nica", "Engenharia. Mecânica"),
    ("sistema da informação", "Sistemas De Informação"),
    ("sistemas da informacao", "Sistemas Da Informação"),
    ("matéria", "Matéria"),
    ("contabilidade", "Ciências Contábeis"),
    ("ciências contábeis", "Ciências Ciências Contábeis"),
    ("arquitetura e urbanismo", "Arquitetura E Urbanismo E Urbanismo"),
    ("baichareu em direito", "Bacharelem Direito"),
    ("baichareu", "Baichareu"),
    (None, "Não Informado"),
])
def test_clean_course(spark, raw, expected):
    assert column_values(spark, [raw], clean_course) == [expected]


def test_employment_flag(spark):
    got = column_values(spark, [" SIM ", "nao", "Não", "talvez", "\tsim\t", None], employment_flag)
    assert got == ["Sim", "Nao", None, None, "Sim", None]


def test_clean_country(spark):
    # The e-mail address is made up for the test.
    got = column_values(spark, [" BRAZIL ", "Brasilien", "ESTADOS UNIDOS", "someone@example.com", None,
                                "a b@c", "brasil"], text.clean_country)
    assert got == ["Brasil", "Brasil", "Estados unidos", "Não informado", None, "A b@c", "Brasil"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_course_dictionary_join_equals_per_line_cleaning(spark, data_root, folder):
    import os

    from pyspark.sql import functions as F

    from recordsmith.functions import values
    from recordsmith.plans import applications
    from recordsmith.sources.exports import read_applicant_lines

    lines = read_applicant_lines(spark, os.path.join(data_root, folder)).select(
        "export", "linha", values.nullify(F.col("curso_de_formacao")).alias("curso"))
    per_line = lines.select("export", "linha", clean_course(F.col("curso")).alias("c"))
    joined = applications.with_clean_course(lines, "curso", "c").select("export", "linha", "c")
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, per_line.collect()))


def test_title_case_random_text_matches_python(spark):
    import random

    rng = random.Random(11)
    alphabet = "abcxyzÁÉÍÓÚáéíóúÇçÃãÕõÂâÊêÔôÀàÜüßÑñ '-.,/0123456789\t\u00a0²ªºİıǅǆΣσς\uffff"
    samples = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 24))) for _ in range(400)]
    assert column_values(spark, samples, text.title_case) == [s.lower().title() for s in samples]


def test_value_mapping_helpers(spark):
    from recordsmith.functions import values

    assert column_values(spark, ["brazil", "x", None], lambda c: values.recode(c, {"brazil": "brasil"})) == [
        "brasil", "x", None]
    assert column_values(spark, ["NA", " NA ", "", None, "ok"], values.is_null_token) == [
        True, False, True, None, False]
    assert column_values(spark, ["sim", "nao", "Sim"], lambda c: values.keep_allowed(c, ["sim", "nao"])) == [
        "sim", "nao", None]
    assert column_values(spark, [None, ""], lambda c: values.fill_missing(c, "Não Informado")) == [
        "Não Informado", ""]


def test_zero_pad_matches_python_on_random_text(spark):
    import random
    import re

    rng = random.Random(3)
    spaces = ["", "", " ", "\t", " ", " ", "\x1c"]
    samples = []
    for _ in range(600):
        core = rng.choice(["", "", "-", "+"]) + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 10)))
        core += rng.choice(["", "", ".0", ".00", ".", ".5", "-100", "e3"])
        samples.append(rng.choice(spaces) + core + rng.choice(spaces))

    def python_pad(text):
        t = text.strip()
        if not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
            return None
        return str(int(float(t))).zfill(8) if len(t) < 16 else str(int(t.split(".")[0])).zfill(8)

    assert column_values(spark, samples, lambda c: text.zero_pad(c, 8)) == [python_pad(s) for s in samples]
