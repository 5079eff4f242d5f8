"""French gender and number inflection. Keywords are inflected once, so the notes never need stemming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_union,
    concat,
    flatten,
    left,
    length,
    lit,
    split,
    transform,
    when,
)

# Articles, prepositions and conjunctions that can be ignored in a keyword. Excludes words that change
# the clinical meaning: "sans", "avec", "non", "sous", or "a" as in "hépatite A".
STOP_WORDS = (
    "à",
    "au",
    "aux",
    "de",
    "des",
    "du",
    "en",
    "et",
    "la",
    "le",
    "les",
    "par",
    "pour",
    "un",
    "une",
)

# Matches an elided stop word, as in "d'urine", but not a standalone letter, as in "vitamine D".
ELISION = r"(?iu)(?<![\p{L}\p{N}])(?:[cdjlmnst]|qu)['’]"

# Singular and plural suffix pairs, applicable to any noun or adjective.
NUMBER_SUFFIXES = (
    ("", "s"),
    ("ail", "aux"),
    ("al", "aux"),
    ("au", "aux"),
    ("eu", "eux"),
    ("ou", "oux"),
)

# Words whose final "s" does not mark a plural: "fois" is unrelated to "foi".
INVARIABLE = (
    "abcès",
    "avis",
    "bas",
    "bras",
    "cas",
    "corps",
    "cours",
    "dans",
    "dos",
    "fils",
    "fois",
    "fonds",
    "mais",
    "mois",
    "pas",
    "plus",
    "poids",
    "pouls",
    "pus",
    "sans",
    "sens",
    "sous",
    "temps",
    "tous",
    "vers",
    "vis",
)

# Suffixes of adjectives and participles that form the feminine by appending "e".
_SUFFIXES_WITH_FEMININE_E = (
    "ant",
    "at",
    "ct",
    "ent",
    "é",
    "i",
    "ieur",
    "in",
    "int",
    "is",
    "it",
    "nd",
    "oid",
    "rt",
    "u",
    "ud",
    "us",
)

# Suffix paradigms for adjectives and participles. The stem must have at least two letters.
GENDER_SUFFIXES = (
    *[
        (suffix, suffix + "e", suffix.removesuffix("s") + "s", suffix + "es")
        for suffix in _SUFFIXES_WITH_FEMININE_E
    ],
    ("al", "ale", "aux", "ales"),
    ("el", "elle", "els", "elles"),
    ("en", "enne", "ens", "ennes"),
    ("er", "ère", "ers", "ères"),
    ("et", "ète", "ets", "ètes"),
    ("eux", "euse", "euses"),
    ("gu", "guë", "güe", "gus", "guës", "gües"),
    ("if", "ive", "ifs", "ives"),
    ("in", "igne", "ins", "ignes"),
    ("teur", "trice", "teurs", "trices"),
)

# Masculine and feminine forms of adjectives that are too short or too irregular for the suffix rules.
IRREGULAR = (
    ("bas", "basse"),
    ("blanc", "blanche"),
    ("bon", "bonne"),
    ("clair", "claire"),
    ("doux", "douce"),
    ("dur", "dure"),
    ("épais", "épaisse"),
    ("faux", "fausse"),
    ("fin", "fine"),
    ("frais", "fraîche"),
    ("gras", "grasse"),
    ("gros", "grosse"),
    ("haut", "haute"),
    ("lent", "lente"),
    ("long", "longue"),
    ("lourd", "lourde"),
    ("majeur", "majeure"),
    ("mineur", "mineure"),
    ("mou", "molle"),
    ("net", "nette"),
    ("noir", "noire"),
    ("nouveau", "nouvelle"),
    ("nul", "nulle"),
    ("sec", "sèche"),
    ("seul", "seule"),
    ("sourd", "sourde"),
)

# Nouns with adjective-like suffixes. Gender inflection would yield a different word, e.g. "foie" from "foi".
NOUNS = (
    "cri",
    "foi",
    "grain",
    "médecin",
    "parti",
    "plant",
    "pli",
    "point",
    "port",
    "rein",
    "sein",
    "sort",
    "vis",
)

# Shorter words are mostly abbreviations, which do not inflect.
MIN_INFLECTED_LENGTH = 3


def _pluralise(word: str) -> str:
    return (
        word
        if word.endswith(("s", "x"))
        else word + ("x" if word.endswith("au") else "s")
    )


def _word_array(words: Sequence[str]) -> Column:
    return split(lit(",".join(words)), ",")


def _inflect(
    word: Column,
    paradigms: Sequence[Sequence[str]],
    stem_pattern: str,
    exclude: Sequence[str] = (),
) -> Column:
    """Inflect a word with each paradigm whose stem matches. Words in ``exclude`` are never inflected or generated."""

    def apply_paradigm(suffixes: Column) -> Column:
        matching_suffixes = F.filter(suffixes, lambda suffix: word.endswith(suffix))
        stems = transform(
            matching_suffixes, lambda suffix: left(word, length(word) - length(suffix))
        )
        stems = F.filter(stems, lambda stem: stem.rlike(stem_pattern))
        return flatten(
            transform(
                stems,
                lambda stem: transform(suffixes, lambda suffix: concat(stem, suffix)),
            )
        )

    forms = array_except(
        flatten(transform(array(*map(_word_array, paradigms)), apply_paradigm)),
        _word_array(exclude),
    )
    return when(array_contains(_word_array(exclude), word), array()).otherwise(forms)


def inflections(word: Column) -> Column:
    """Return the word, then its number variants and, for adjective or participle suffixes, its gender variants.

    This is a heuristic that uses no lexicon. Most spurious forms are not real words, and the
    exception lists above cover the common cases where they would be.
    """
    variants = concat(
        _inflect(word, NUMBER_SUFFIXES, ".", INVARIABLE),
        _inflect(
            word, GENDER_SUFFIXES, "..", [*INVARIABLE, *NOUNS, *map(_pluralise, NOUNS)]
        ),
        _inflect(word, [(*pair, *map(_pluralise, pair)) for pair in IRREGULAR], "^$"),
    )
    variants = F.filter(variants, lambda form: length(form) >= MIN_INFLECTED_LENGTH)
    is_inflectable = word.rlike(rf"^\p{{L}}{{{MIN_INFLECTED_LENGTH},}}$")
    return when(is_inflectable, array_union(array(word), variants)).otherwise(
        array(word)
    )
