"""Candidate PII spans, with format and context features for each span.

All logic is SQL over per-row arrays. The patterns use possessive quantifiers and match only from
the start of a character run, so they take linear time and avoid stack overflows on very long input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartsift.llm.frames import with_computed_columns

KINDS = ("email", "ip", "card", "phone", "national_id", "account", "secret")

_CONTEXT_CHARS = 32
# Keywords that precede a secret in English, French, German and Spanish.
_PASSWORD_WORDS = (
    "password|passwd|pwd|passphrase|mot de passe|passwort|kennwort|contraseña"
)
_SECRET_WORDS = f"{_PASSWORD_WORDS}|secret|token|key|bearer|auth|credentials?|clé|jeton|schlüssel|clave"
# Matches a value without trailing sentence punctuation.
_VALUE = r'(?:[.,;]*+[^\s"\x27=:,;.]++)++'

_DIGITS = "regexp_replace(c.value, '[^0-9]+', '')"
_PASSES_LUHN = f"""length({_DIGITS}) BETWEEN 13 AND 19 AND aggregate(
    transform(split(reverse({_DIGITS}), ''), (d, k) -> IF(k % 2 = 0, int(d), 2 * int(d) % 10 + int(d) DIV 5)),
    0L, (a, b) -> a + b) % 10 = 0"""
_IS_IPV4 = (
    r"c.value || '.' RLIKE r'^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?\.){4}$'"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex that extracts candidate spans from texts matching the ``hint`` prefilter.

    Spans that satisfy the ``certain`` SQL predicate do not need model scoring.
    """

    kind: str
    hint: str
    pattern: str
    certain: str = "false"


_QUOTED_VALUE = r'[=:] ?["\x27]'
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _IS_IPV4
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _PASSES_LUHN),
    CandidateGenerator(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
    ),
    CandidateGenerator(
        "email",
        r"at[\])]",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?<=\w)(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+])(?:\+\d{1,3} ?)?(?:\(\d{2,4}\) ?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)",
    ),
    CandidateGenerator(
        "national_id", "[0-9]", r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "account",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        "[0-9]|[A-Z]{16}",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|[A-Z]{16})[\w-]{16,}+",
    ),
    CandidateGenerator("secret", "[=:]", rf'(?<=[=:] ?["\x27]?){_VALUE}'),
    CandidateGenerator(
        "secret",
        _QUOTED_VALUE,
        r'(?<=[=:] ?")[^"\n]++(?=")|(?<=[=:] ?\x27)[^\x27\n]++(?=\x27)',
    ),
    CandidateGenerator(
        "secret",
        f"(?i){_PASSWORD_WORDS}",
        rf"(?<= (?:is|was|est|ist|lautet|es) ){_VALUE}",
    ),
    CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w+/.-])(?=[\w+/.-]{24})[\w-]++(?:[+/.]++[\w-]++)++=*+",
    ),
    CandidateGenerator("secret", "://", r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]++(?=@)"),
    CandidateGenerator(
        "secret",
        "-----",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:-{0,4}+[^-]++)*+(?:-----END [A-Z ]++-----)?",
    ),
)


def _char_count_sql(char_class: str) -> str:
    return f"length(regexp_replace(c.value, r'[^{char_class}]+', ''))"


def _has_cue_sql(cue_pattern: str) -> str:
    return rf"c.before RLIKE r'(?i)(?<![a-z])(?:{cue_pattern})(?![a-z])'"


FEATURES = (
    *[f"c.kind = {kind}" for kind in range(len(KINDS))],
    "c.generator",
    "length(c.value)",
    *[
        _char_count_sql(char_class)
        for char_class in ("0-9", "A-Z", "a-z", " ", ".", ":", r"\-")
    ],
    "size(array_distinct(split(c.value, ''))) / length(c.value)",
    _PASSES_LUHN,
    r"c.value RLIKE r'^\p{XDigit}+$'",
    r"c.value RLIKE r'^[+(]'",
    "startswith(c.value, '0')",
    r"c.value RLIKE r'^(?:19|20)\d\d\D|\D(?:19|20)\d\d$'",
    "c.value RLIKE '^(?:AKIA|ASIA|AIza|gh[pousr]_|[sp]k[-_]|xox[abp]-|eyJ|-----)'",
    _has_cue_sql("call|phone|tel|mobile|cell|fax|dial|reach|contact"),
    _has_cue_sql("card|visa|mastercard|amex|credit|debit|iban|account|transfer"),
    _has_cue_sql("ssn|social|security|taxpayer|insurance"),
    _has_cue_sql(_SECRET_WORDS),
    _has_cue_sql(_PASSWORD_WORDS),
    _has_cue_sql(rf"(?:{_SECRET_WORDS})\W*+$"),
    r"c.value RLIKE r'^\p{L}\p{Ll}*+$'",
    r"c.after RLIKE r'^[+/.]\w'",
    _has_cue_sql(
        "order|invoice|isbn|ref|serial|part|version|build|commit|checksum|tracking|total|date|time|page"
    ),
    r"""c.before RLIKE r'[=:] ?"?$'""",
    r"c.after RLIKE r'^ ?(?:[%€$]|(?:units|items|km|kg|ms|am|pm)\b)'",
)


def prefix_scan_sql(array_col: str, combine_sql: str) -> str:
    """Build SQL for an inclusive prefix scan of an integer array column, in O(log n) passes.

    ``combine_sql`` is a SQL expression over ``a`` and ``b``.
    """
    offsets_sql = f"transform(sequence(0, int(log2(size({array_col}) + 1))), power -> shiftleft(1, power))"
    shifted_sql = "transform(totals, (total, k) -> coalesce(get(totals, k - reach), 0))"
    return f"aggregate({offsets_sql}, {array_col}, (totals, reach) -> zip_with(totals, {shifted_sql}, (a, b) -> {combine_sql}))"


def with_candidates(df: DataFrame) -> DataFrame:
    """Add a ``candidates`` array with each span's kind index, start, end, certainty flag and features.

    The ``text`` column must be non-null. Spark's regex extraction does not return match offsets, so
    they are computed as prefix sums of the match lengths and the gaps between matches. The gaps also
    supply the context. The left context extends into the previous match because that match may be
    the cue, as in ``login: pwd=...``.
    """
    indexed_generators = list(enumerate(CANDIDATE_GENERATORS))
    hint_cols = {
        hint: f"hint{i}"
        for i, hint in enumerate(
            dict.fromkeys(gen.hint for gen in CANDIDATE_GENERATORS)
        )
    }
    df = with_computed_columns(
        df, **{name: f"text RLIKE r'{hint}'" for hint, name in hint_cols.items()}
    )
    sql_builders = {
        "found": lambda i, gen: f"regexp_extract_all(IF({hint_cols[gen.hint]}, text, ''), r'{gen.pattern}', 0)",
        "gaps": lambda i, gen: f"split(IF(size(found{i}) > 0, text, ''), r'{gen.pattern}')",
        "strides": lambda i, gen: f"transform(found{i}, (value, k) -> length(gaps{i}[k]) + length(value))",
        "spans": lambda i, gen: f"""transform({prefix_scan_sql(f"strides{i}", "a + b")}, (stop, k) -> named_struct(
            'generator', {i}, 'kind', {KINDS.index(gen.kind)}, 'end', stop, 'value', found{i}[k],
            'before', right(coalesce(get(found{i}, k - 1), '') || gaps{i}[k], {_CONTEXT_CHARS}),
            'after', left(gaps{i}[k + 1], {_CONTEXT_CHARS})))""",
    }
    for name, build_sql in sql_builders.items():
        df = with_computed_columns(
            df, **{f"{name}{i}": build_sql(i, gen) for i, gen in indexed_generators}
        )
    certain_sql = " ".join(
        f"WHEN {i} THEN {gen.certain}" for i, gen in indexed_generators
    )
    certain_sql = f"CASE c.generator {certain_sql} END"
    spans_sql = f"concat({', '.join(f'spans{i}' for i, _ in indexed_generators)})"
    features_sql = ", ".join(f"double({feature})" for feature in FEATURES)
    candidates_sql = f"""transform(
        {spans_sql},
        c -> named_struct(
            'kind', c.kind, 'start', c.end - length(c.value), 'end', c.end,
            'certain', {certain_sql}, 'features', array({features_sql})))"""
    return with_computed_columns(df, candidates=candidates_sql)
