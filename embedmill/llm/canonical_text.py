"""Normalization of licence texts to a canonical form for matching, using built-in Spark functions.

Follows the SPDX matching guidelines: case, whitespace, punctuation, clause numbers, spelling
variants, copyright notices and the holder's name are ignored; every other word is significant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that indicate licence terms rather than a holder's name, and so end a copyright notice.
LICENSE_TERM_WORDS = """
    all are available commercial confidential distributed everyone except forbidden is licence
    licenced license licensed may must no noncommercial not only permission permitted prohibited
    proprietary redistribution released rights shall spdx this under unless use used without
""".split()
# Legal entity suffixes that end a company name.
COMPANY_SUFFIXES = ["co", "corp", "gmbh", "inc", "llc", "ltd"]
# Maps spelling variants, as stems without spaces, to their canonical spelling.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# The (prefix, suffix) pairs that surround the holder's name in short licences.
HOLDER_DELIMITERS = [
    ("neitherthename", "maybeusedtoendorse"),
    ("softwareisprovidedby", "asisandany"),
    ("providedasisand", "allwarrantieswith"),
    ("innoeventshall", "beliablefor"),
]
MAX_HOLDER_CHARS = 120
RIGHTS_RESERVED_PHRASE = "allrightsreserved"

# Require a symbol, year or placeholder, as licence text also uses the phrase "copyright notice".
_COPYRIGHT_PREFIX = (
    r"copyright[ \t:]*+(?:\(c\)|©|(?=\d{4}|[<\[{]))"
    r"|©|\(c\)(?=[ \t]*+(?:\d{4}|copyright))"
)
# The holder extends to the end of the line or sentence. Initials and addresses may contain dots.
_SEPARATOR = r"[^\p{L}\p{N}\n.;!]*+"
_WORD = r"\p{L}\.(?!\S)|[\p{L}\p{N}](?:\S*[\p{L}\p{N}])?"
_COMPANY = rf"(?:{'|'.join(COMPANY_SUFFIXES)})\b"
_NAME = rf"(?!(?:{'|'.join(LICENSE_TERM_WORDS)})\b|{_COMPANY})(?:{_WORD})"
_COMPANY_WITH_CONTINUATION = rf"{_COMPANY}\.?(?=[ ,]*+(?:and\b|or\b|{_COMPANY}))"
_PLACEHOLDER = r"[^\w<\[]{0,20}+[<\[](?:year|yyyy|name)\b[^>\]]{0,60}+[>\]]"
_HOLDER = rf"(?:{_PLACEHOLDER}|{_SEPARATOR}(?:{_NAME}|{_COMPANY_WITH_CONTINUATION})){{0,40}}+(?:{_SEPARATOR}{_COMPANY})?"
COPYRIGHT_PATTERN = rf"(?:{_COPYRIGHT_PREFIX}){_HOLDER}(?:[^\w<]{{0,20}}+<[^\s>.@]*+[.@][^\s>]{{0,200}}+>)?"
CLAUSE_NUMBER_PATTERN = (
    r"([\s*#/])\(?(?:\d{1,2}[.)]|[a-z]\))(?!\S)(?<!version[^\w.]{1,20}\d\.)"
)
IGNORED_CHARS_PATTERN = r"[^a-z\n\p{L}\p{N}]+"


def with_normalized_lines(texts: DataFrame) -> DataFrame:
    """Replace `text` with `lines`: lowercase alphanumerics and newlines, sans copyright notices."""
    lowercased = F.lower(F.concat(F.lit(" "), F.coalesce("text", F.lit(""))))
    text = F.col("text")
    has_copyright_marker = (
        text.contains("copyright") | text.contains("©") | text.contains("(c)")
    )
    lines = F.when(
        has_copyright_marker, F.regexp_replace(text, COPYRIGHT_PATTERN, "\n")
    ).otherwise(text)
    lines = F.regexp_replace(
        F.regexp_replace(lines, CLAUSE_NUMBER_PATTERN, "$1"), IGNORED_CHARS_PATTERN, ""
    )
    texts = texts.withColumn(
        "text", _apply_replacements(lowercased, {"\r\n": "\n", "\r": "\n", "&": "and"})
    )
    lines = _apply_replacements(
        lines, {RIGHTS_RESERVED_PHRASE: f"\n{RIGHTS_RESERVED_PHRASE}\n"}
    )
    return texts.withColumn("lines", lines).drop("text")


def with_canonical_form(df: DataFrame, lines_column: str) -> DataFrame:
    """Add `form`: `lines_column` with spelling normalized and newlines and holder names removed.

    "All rights reserved" is part of a copyright notice, so it is kept only if it is the whole text.
    """
    form = F.col("form")
    holder_pattern = f".{{1,{MAX_HOLDER_CHARS}}}?"
    delimited_holder_pattern = "|".join(
        f"(?<={prefix}){holder_pattern}(?={suffix})"
        for prefix, suffix in HOLDER_DELIMITERS
    )
    # Use a separate projection per step, or each condition would re-evaluate all earlier steps.
    for step in (
        _apply_replacements(F.col(lines_column), {"\n": "", **SPELLING_VARIANTS}),
        F.when(
            form.contains("innoeventshall"),
            F.regexp_replace(form, delimited_holder_pattern, ""),
        ).otherwise(form),
        F.when(form == RIGHTS_RESERVED_PHRASE, form).otherwise(
            _apply_replacements(form, {RIGHTS_RESERVED_PHRASE: ""})
        ),
    ):
        df = df.withColumn("form", step)
    return df


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
