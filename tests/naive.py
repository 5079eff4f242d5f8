"""Brute-force reference implementations of logic that plain SQL cannot express, favouring clarity over speed."""

import csv
import difflib
import html
import io
import itertools
import re
import unicodedata
import zipfile
from collections import Counter, defaultdict
from datetime import date
from functools import cache


@cache
def words(text):
    runs = itertools.groupby(
        (text or "").lower(), key=lambda char: unicodedata.category(char)[0] in "LN"
    )
    return tuple("".join(run) for is_word, run in runs if is_word)


def day(text):
    try:
        return (
            date.fromisoformat(text[:10])
            if re.match(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def code_list(text):
    return list(
        dict.fromkeys(
            filter(None, (code.strip(" ") for code in (text or "").split(",")))
        )
    )


def edit_distance(a, b):
    @cache
    def distance(i, j):
        if not (i and j):
            return i + j
        min_cost = min(
            distance(i - 1, j) + 1,
            distance(i, j - 1) + 1,
            distance(i - 1, j - 1) + (a[i - 1] != b[j - 1]),
        )
        is_transposition = i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]
        return (
            min(min_cost, distance(i - 2, j - 2) + 1) if is_transposition else min_cost
        )

    return distance(len(a), len(b))


def moves(tokens, terms):
    costs = []
    for positions in itertools.product(
        *[[i for i, word in enumerate(tokens) if word == term] for term in terms]
    ):
        if len(set(positions)) == len(positions):
            shifts = [
                position - term_index for term_index, position in enumerate(positions)
            ]
            costs.append(max(shifts) - min(shifts))
    return min(costs, default=None)


def components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


class Notes:
    """Reference implementation of keyword search over the sentences of clinical notes."""

    def __init__(self, documents):
        self.sentences = [
            (document["store_id"], offset, phrase["texte"])
            for document in documents
            if document["source"] == "CR"
            for offset, phrase in enumerate(document["phrases"] or [])
            if phrase and phrase["texte"] is not None
        ]
        self.vocabulary = {
            word for _, _, text in self.sentences for word in words(text)
        }
        self.expansions = cache(self._expansions)

    def _expansions(self, term, distance):
        max_edits = min(max(distance or 0, 0), 2)
        candidates = sorted(
            (edit_distance(term, word), word)
            for word in self.vocabulary
            if abs(len(word) - len(term)) <= max_edits
        )
        return [(edits, word) for edits, word in candidates if edits <= max_edits][:50]

    def holds(self, text, kind, value, distance):
        tokens, terms = words(text), words(value)
        if kind == "terms":
            return set(terms) <= set(tokens)
        if kind != "phrase" and not set(terms[:-1]) <= set(tokens):
            return False
        if kind == "prefix":
            return any(token.startswith(terms[-1]) for token in tokens)
        if kind == "fuzzy":
            return any(
                word in tokens for _, word in self.expansions(terms[-1], distance)
            )
        min_slop = moves(tokens, terms)
        return min_slop is not None and min_slop <= max(distance or 0, 0)

    def where(self, kind, value, distance=0):
        return {
            sentence
            for sentence in self.sentences
            if self.holds(sentence[2], kind, value, distance)
        }

    def rule_hits(self, rules):
        clauses = {}
        for rule in rules:
            term_count = len(words(rule["value"]))
            kind = rule["kind"]
            is_valid = (
                term_count > 0
                if kind in ("terms", "phrase")
                else kind in ("prefix", "fuzzy") and term_count == 1
            )
            if is_valid and rule["keyword"] is not None and rule["clause"] is not None:
                matches = self.where(kind, rule["value"], rule["distance"])
                candidates = clauses.get(
                    (rule["keyword"], rule["clause"]), set(self.sentences)
                )
                clauses[rule["keyword"], rule["clause"]] = (
                    candidates - matches if rule["negated"] else candidates & matches
                )
        return {
            (keyword, *sentence)
            for (keyword, _), matches in clauses.items()
            for sentence in matches
        }

    def satisfying(self, query):
        """Return the sentences matching a well-formed search query, evaluated with set operations."""
        tokens = re.findall(r'-?"[^"]*"(?:~\d+)?|-?\(|[)|+]|[^\s()|+]+', query)

        def evaluate_expression():
            result, operator = set(self.sentences), "+"
            while tokens and (token := tokens.pop(0)) != ")":
                if token in "|+":
                    operator = token
                    continue
                text, _, distance = token.lstrip("-").partition("~")
                kind = (
                    "phrase"
                    if '"' in text
                    else "prefix" if "*" in text else "fuzzy" if distance else "terms"
                )
                matches = (
                    evaluate_expression()
                    if text == "("
                    else self.where(kind, text, int(distance or 0))
                )
                if token.startswith("-"):
                    matches = set(self.sentences) - matches
                result = result | matches if operator == "|" else result & matches
                operator = "+"
            return result

        return evaluate_expression()


def decode(file):
    charset = (file["charset"] or "utf-8").lower()
    try:
        text = (
            file["content"].decode(charset)
            if charset in ("utf-8", "iso-8859-1")
            else None
        )
    except UnicodeDecodeError:
        return None
    return text and text.replace("\r\n", "\n").replace("\r", "\n")


def parse_table(text):
    """Parse CSV text into a set of column names and a list of row dictionaries."""
    names, *rows = [row for row in csv.reader(io.StringIO(text)) if row] or [[]]
    names = [name or f"Unnamed: {position}" for position, name in enumerate(names)]
    return set(names), [
        {name: (row + [""] * len(names))[names.index(name)] or None for name in names}
        for row in rows
    ]


def diff_cells(expected, actual):
    (old_columns, old_rows), (new_columns, new_rows) = map(
        parse_table, (expected, actual)
    )
    pairs = enumerate(itertools.zip_longest(old_rows, new_rows, fillvalue={}), 1)
    common_columns = old_columns & new_columns
    cells = [
        (row_num, name, old.get(name), new.get(name))
        for row_num, (old, new) in pairs
        for name in common_columns
    ]
    return [cell for cell in cells if cell[2] != cell[3]]


def diff_rows(expected, actual, keys):
    (old_columns, old_rows), (new_columns, new_rows) = map(
        parse_table, (expected, actual)
    )
    unmatched_columns = {
        "expected_column": old_columns - new_columns,
        "actual_column": new_columns - old_columns,
    }
    diffs = [
        (kind, None, None, None, None, name, None, None)
        for kind, names in unmatched_columns.items()
        for name in names
    ]
    common_columns = sorted(old_columns & new_columns)
    old, new = (
        [tuple(row[name] for name in common_columns) for row in rows]
        for rows in (old_rows, new_rows)
    )
    unmatched_by_key = defaultdict(lambda: (Counter(), Counter()))
    for side, unmatched_rows in enumerate(
        [Counter(old) - Counter(new), Counter(new) - Counter(old)]
    ):
        for row, count in unmatched_rows.items():
            unmatched_by_key[tuple(map(dict(zip(common_columns, row)).get, keys))][
                side
            ][row] = count
    for key, (missing, extra) in unmatched_by_key.items():
        if missing.total() == extra.total() == 1:
            (before,), (after,) = missing, extra
            cells = [
                cell
                for cell in zip(common_columns, before, after)
                if cell[1] != cell[2]
            ]
            diffs += [
                ("cell", key, old.index(before) + 1, new.index(after) + 1, 1, *cell)
                for cell in cells
            ]
        else:
            diffs += [
                ("missing_row", key, old.index(row) + 1, None, n, None, None, None)
                for row, n in missing.items()
            ]
            diffs += [
                ("extra_row", key, None, new.index(row) + 1, n, None, None, None)
                for row, n in extra.items()
            ]
    return diffs


def spans(expected, actual):
    diffs = []
    for kind, i, i_end, j, j_end in difflib.SequenceMatcher(
        None, expected, actual, autojunk=False
    ).get_opcodes():
        if kind in ("delete", "replace"):
            diffs.append(("-", i, i_end, expected[i:i_end]))
        if kind in ("insert", "replace"):
            diffs.append(("+", j, j_end, actual[j:j_end]))
    return diffs


def _parse_sheets(content):
    """Parse a workbook with regexes, yielding each sheet's name and its values keyed by (row index, column letters)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(tag, markup):
        return html.unescape(
            "".join(re.findall(rf"<{tag}(?: [^>]*)?>(.*?)</{tag}>", markup, re.DOTALL))
        )

    def iter_elements(tag, markup):
        for attributes, body in re.findall(
            rf"<{tag}((?: [^>]*?)?)(?:/>|>(.*?)</{tag}>)", markup, re.DOTALL
        ):
            yield dict(re.findall(r'(\S+)="([^"]*)"', attributes)), body

    shared_strings = [
        extract_text("t", body)
        for _, body in iter_elements("si", parts.get("xl/sharedStrings.xml", ""))
    ]
    targets = {
        rel["Id"]: rel["Target"]
        for rel, _ in iter_elements("Relationship", parts["xl/_rels/workbook.xml.rels"])
    }
    for sheet, _ in iter_elements("sheet", parts["xl/workbook.xml"]):
        cells = {}
        for cell, body in iter_elements(
            "c", parts["xl/" + targets[sheet["r:id"]].removeprefix("/xl/")]
        ):
            convert = {
                "s": lambda i: shared_strings[int(i)],
                "str": str,
                "e": lambda _: "",
            }.get(cell.get("t"), float)
            if (
                value := (
                    convert(extract_text("v", body))
                    if extract_text("v", body)
                    else extract_text("t", body)
                )
            ) != "":
                column, row = re.fullmatch(r"(\D+)(\d+)", cell["r"]).groups()
                cells[int(row) - 1, column] = value
        yield html.unescape(sheet["name"]), cells


def workbook_differences(expected, actual):
    if actual is None:
        return [("missing_file",)]
    try:
        old_sheets = dict(_parse_sheets(expected))
        new_sheets = dict(_parse_sheets(actual))
    except zipfile.BadZipFile:
        return [("unreadable",)]
    diffs = [("missing_sheet", name) for name in old_sheets.keys() - new_sheets.keys()]
    for sheet in old_sheets.keys() & new_sheets.keys():
        sides = old_sheets[sheet], new_sheets[sheet]
        old_columns, new_columns = (
            {name: column for (row, column), name in cells.items() if row == 0}
            for cells in sides
        )
        row_counts = {max((row for row, _ in cells), default=0) for cells in sides}
        diffs += [
            ("expected_column", sheet, None, name)
            for name in old_columns.keys() - new_columns
        ]
        diffs += [
            ("actual_column", sheet, None, name)
            for name in new_columns.keys() - old_columns
        ]
        diffs += [("row_count", sheet)] * (len(row_counts) - 1)
        for row, name in itertools.product(
            range(1, max(row_counts) + 1), old_columns.keys() & new_columns
        ):
            pair = sides[0].get((row, old_columns[name])), sides[1].get(
                (row, new_columns[name])
            )
            if pair[0] != pair[1]:
                typed_values = [
                    value if isinstance(value, dtype) else None
                    for dtype in (str, float)
                    for value in pair
                ]
                diffs.append(("cell", sheet, row, name, *typed_values))
    return diffs
