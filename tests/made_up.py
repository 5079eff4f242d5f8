"""Test data builders. All patients, notes, codes and corrupt payloads here are synthetic."""

import io
import json
import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from chartsift.functions.tags import AFFIRMING_TAGS
from chartsift.schemas import DOCUMENT_SCHEMA

ANAESTHESIA = "CR d'anesthésie"
STORED_DOCUMENT_SCHEMA = StructType(
    [StructField("store_id", LongType()), *DOCUMENT_SCHEMA]
)

_STRING = pa.string()
_CITATION_FIELDS = {
    "documents": pa.list_(_STRING),
    "ecartsExamen": pa.list_(pa.int32()),
}
_DOCUMENT_ARROW_SCHEMA = to_arrow_schema(STORED_DOCUMENT_SCHEMA)
SCHEMAS = {
    "clinical_docs": _DOCUMENT_ARROW_SCHEMA,
    "clinical_docs_next": _DOCUMENT_ARROW_SCHEMA.remove(
        len(_DOCUMENT_ARROW_SCHEMA) - 1
    ).append(pa.field("examenImagerie", pa.list_(_STRING))),
    "doc_feed": pa.schema(
        {
            "seq": pa.int64(),
            "store_id": pa.int64(),
            "op": _STRING,
            "written_at": pa.timestamp("us", "UTC"),
            "payload": _STRING,
        }
    ),
    "patient_records": pa.schema(
        {
            "ipp": _STRING,
            "identite": pa.struct({"sexe": _STRING, "anneeNaissance": pa.int32()}),
            "tumeurs": pa.list_(
                pa.struct({"uri": _STRING, "stade": _STRING, **_CITATION_FIELDS})
            ),
            "suivi": pa.struct({"statut": _STRING, **_CITATION_FIELDS}),
        }
    ),
    "billing_rows": pa.schema(
        {
            "code_visite": _STRING,
            "ghm_code": _STRING,
            "ghm_lib": _STRING,
            "sortie": pa.date32(),
        }
    ),
    "cohort_patients": pa.schema({"ipp": _STRING, "cohort": _STRING}),
    "requested_docs": pa.schema({"id": _STRING}),
    "report_files": pa.schema(
        {"file_path": _STRING, "charset": _STRING, "content": pa.binary()}
    ),
    "workbook_files": pa.schema({"file_path": _STRING, "content": pa.binary()}),
    "keyword_codes": pa.schema({"keyword": _STRING, "codes": _STRING}),
    "keyword_rules": pa.schema(
        {
            "keyword": _STRING,
            "clause": pa.int32(),
            "kind": _STRING,
            "value": _STRING,
            "distance": pa.int32(),
            "negated": pa.bool_(),
        }
    ),
    "term_synonyms": pa.schema({"term": _STRING, "synonym": _STRING}),
}


def sentence(text, free_of=AFFIRMING_TAGS, with_tags=(), order=None):
    return {
        "texte": text,
        "ordre": order,
        "tagAvec": list(with_tags),
        "tagSans": None if free_of is None else list(free_of),
    }


def note(patient, note_date, *sentences, kind="Consultation", **fields):
    phrases = [sentence(item) if isinstance(item, str) else item for item in sentences]
    metadata = {
        "source": "CR",
        "dateDebut": f"{note_date}T08:00:00Z",
        "type": {"libelle": kind},
    }
    return {"ipp": patient, "phrases": phrases, **metadata, **fields}


def stay(
    patient, admission_date, discharge_date, diagnoses=(), procedures=(), **fields
):
    return {
        "ipp": patient,
        "source": "PMSI",
        "dateDebut": f"{admission_date}T10:00:00Z",
        "dateFin": f"{discharge_date}T10:00:00Z",
        "diagnostics": [
            {"uri": f"cim10:{code}", "type": "associe"} for code in diagnoses
        ],
        "actes": [{"uri": f"ccam:{code}"} for code in procedures],
        **fields,
    }


def numbered(rows):
    """Assign each document a sequential ``store_id`` from 1 and a matching ``id``, preserving existing values."""
    return [
        {"store_id": n, "id": f"{row.get('source')}_{n}", **row}
        for n, row in enumerate(rows, 1)
    ]


def as_arrow(name, rows):
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def table(spark, name, rows):
    return spark.createDataFrame(as_arrow(name, rows))


def documents(spark, *rows):
    return table(spark, "clinical_docs", numbered(rows))


def change(seq, store_id, document=None, op="index", minutes=0):
    payload = (
        json.dumps({"id": f"DOC_{store_id}", **document})
        if isinstance(document, dict)
        else document
    )
    return (
        seq,
        store_id,
        op,
        datetime(2024, 4, 1, tzinfo=UTC) + timedelta(minutes=minutes),
        payload,
    )


def workbook(sheets, inline=False):
    """Build XLSX bytes from a mapping of sheet names to rows. A tuple gives a cell's type and raw XML content."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    shared_strings = []

    def render_cell(address, value):
        if isinstance(value, str):
            runs = f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>"
            shared_strings.append(f"<si>{runs}</si>")
            value = (
                ("inlineStr", f"<is>{runs}</is>")
                if inline
                else ("s", f"<v>{len(shared_strings) - 1}</v>")
            )
        cell_type, content = (
            value if isinstance(value, tuple) else ("n", f"<v>{value}</v>")
        )
        return (
            "" if value is None else f'<c r="{address}" t="{cell_type}">{content}</c>'
        )

    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name, rows in sheets.items():
            cells = [
                [
                    render_cell(f"{col}{n}", value)
                    for col, value in zip([*"ABC", "AA"], row)
                ]
                for n, row in enumerate(rows, 1)
            ]
            data = "".join(
                f'<row r="{n}">{"".join(row)}</row>'
                for n, row in enumerate(cells, 1)
                if row
            )
            archive.writestr(
                f"xl/worksheets/{name}.xml",
                f"<worksheet {main_ns}><sheetData>{data}</sheetData></worksheet>",
            )
        sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
        rels = [
            f'<Relationship Id="{name}" Target="{"/xl/" * inline}worksheets/{name}.xml"/>'
            for name in sheets
        ]
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {main_ns} {rels_ns}><sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(rels)}</Relationships>",
        )
        if not inline:
            archive.writestr(
                "xl/sharedStrings.xml",
                f"<sst {main_ns}>{''.join(shared_strings)}</sst>",
            )
    return buffer.getvalue()


def write_tree(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def write_warehouse(folder, **tables):
    """Write every table as Parquet. Tables that are not provided are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            as_arrow(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
            row_group_size=100,
        )
    return str(folder)


DICTIONARY = [
    ("anémie", "D75"),
    ("anémie", "D75"),
    ("anémie", " C10.1 , E60,"),
    ("Anémie", "C10"),
    (" sepsis ", "A41.5,"),
    ("embolie pulmonaire", "I26"),
    ("perte de poids de", "E60.2"),
    ("rétention d'urine", "R33"),
    ("œdème", "r60"),
    ("broncho-pneumopathie", "J18"),
    ("B12", "E60"),
    ("introuvable", "Q00"),
    ("escarre", None),
    ("grade", " , "),
    (None, "D75"),
    ("", "D75"),
    (" ? ", "D75"),
    ("*", "D75"),
    ('"choc infectieux', "A41"),
    ("escarre + (", "L89"),
    ("anémie~1", "D75"),
    ("Esca*", "L89"),
    ("sepsis | escarre + grade", "A41"),
    ("-anémie -de", "Z00"),
    ('"pulmonaire embolie"~2', "I26"),
    ('œdème -(grade | "de poids")', "R60"),
    ("-(-sepsis -a*)", "A41"),
]
RULES = [
    ("anémie~1", 1, "fuzzy", "Anémie", 1, False),
    ("anémie~1", 1, "fuzzy", "Anémie", 1, False),
    ("Esca*", 1, "prefix", "Esca", None, None),
    ("short", 1, "prefix", "d", 0, False),
    ("short", 1, "prefix", "p", 0, True),
    ("œdème", 1, "terms", "œdème", 0, False),
    ("œdème", 1, "terms", "grade", 0, True),
    ("œdème", 2, "phrase", "de poids", -1, None),
    ("near", 1, "phrase", "de poids de", 2, False),
    ("near", 2, "phrase", "pulmonaire embolie", 2**31 - 1, False),
    ("absent", 1, "fuzzy", "escarre", 9, True),
    ("absent", 1, "terms", "de", 0, True),
    ("tiny", 1, "fuzzy", "de", 2, False),
    ("B12", 1, "regex", "b.2", 0, False),
    ("empty", 1, "terms", " ", 0, False),
    ("empty", 2, "prefix", "two words", 0, False),
    (None, 1, "terms", "sepsis", 0, False),
    ("no clause", None, "terms", "sepsis", 0, False),
    ("none", 1, "fuzzy", "zzzzzz", 1, False),
]
SYNONYMS = [
    ("SEPSIS", "choc infectieux"),
    ("sepsis", "Choc  infectieux"),
    ("choc infectieux", "grade"),
    ("anémie", "anémie"),
    ("embolie pulmonaire", "EP"),
    ("de grade 3", "B12"),
    ("Grade 4", "de poids"),
    ("pulmonaire embolie", "grade"),
    (None, "grade"),
    ("anémie", None),
    ("anémie", " "),
]
_FRAGMENTS = (
    "anémie",
    "ANÉMIE",
    "anemie",
    "anémie",
    "anéime",
    "anémies",
    "naémie",
    "sepsis",
    "escarre",
    "escrare",
    "escarres",
    "grade",
    "embolie",
    "pulmonaire",
    "embolie pulmonaire",
    "perte de poids",
    "de",
    "poids",
    "Œdème",
    "oedeme",
    "rétention d’urine",
    "choc infectieux",
    "broncho-pneumopathie",
    "B12",
    "EP",
    "a",
    "📌",
    "m²",
    '"',
    ";",
)
_DIAGNOSES = (
    "D75",
    "D75.1",
    "C10.1",
    "C10.2",
    "E60",
    "A41.5",
    "A41",
    "I26.0",
    "R60",
    "Z5101",
    "C1",
    "",
    "d75",
)
_TAGS = (*AFFIRMING_TAGS, "SANS_FAMILIAL")


class _DirtyDataGenerator:
    """Generate random test data with frequent null, blank, duplicate and out-of-order values."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, value, *dirty_values):
        return (
            self.pick([None, *dirty_values]) if self.random.random() < 0.08 else value
        )

    def some(self, factory, max_size):
        return self.mostly(
            [self.mostly(factory()) for _ in range(self.random.randint(0, max_size))]
        )

    def patient(self):
        ids = [f"{n}00000000" for n in range(1, 10)] + [
            "A1",
            "a1",
            "399999999",
            "3999999990",
        ]
        return (
            "000000000"
            if self.random.random() < 0.34
            else self.mostly(self.pick(ids), "", "A1 ")
        )

    def day(self):
        return date(2022, 11, 1) + timedelta(days=self.random.randint(0, 440))

    def timestamp(self, day):
        formatted = f"{day}{self.pick(['T00:30:00.000+0200', 'T23:45:00Z', ''])}"
        return self.mostly(
            formatted,
            "",
            "inconnue",
            "2023-02-30",
            "01/09/2023",
            "2023-1-05T",
            "9999-12-31",
            "1900-01-01",
        )

    def text(self):
        parts = [
            self.pick(_FRAGMENTS) + self.pick([" ", " ", ", ", "\t", "\r\n", "\r", " "])
            for _ in range(6)
        ]
        return self.mostly("".join(parts[: self.random.randint(1, 6)]), "", " ")

    def sentence(self):
        free_of = [tag for tag in _TAGS if self.random.random() < 0.85]
        with_tags = [
            tag for tag in ("AVEC_ATCD", "AVEC_FAMILIAL") if self.random.random() < 0.5
        ]
        tags = {
            "tagSans": self.mostly(free_of, [], [None, *free_of * 2]),
            "tagAvec": self.mostly(with_tags),
        }
        return {
            "texte": self.text(),
            "ordre": self.mostly(self.random.randint(0, 9)),
            **tags,
        }

    def stay_number(self):
        return "007" if self.random.random() < 0.3 else str(self.random.randint(1, 150))

    def document(self):
        day = self.day()
        source = self.pick(["CR"] * 7 + ["PMSI"] * 3 + ["Fiche tumeur"])
        label = self.pick(
            [
                ANAESTHESIA,
                "CR d’anesthésie",
                "Lettre de liaison",
                "Fiche initiale",
                None,
            ]
        )
        row = {
            "id": self.mostly(
                (
                    f"PMSI_{self.stay_number()}"
                    if source == "PMSI"
                    else f"CR_{self.random.randint(1, 900)}"
                ),
                "",
            ),
            "ipp": self.patient(),
            "source": self.mostly(source, "cr", ""),
            "dateDebut": self.timestamp(day),
            "dateFin": self.timestamp(
                day + timedelta(days=self.pick([-2, 0, 2, 3, 3, 9, 20, 45]))
            ),
            "titre": self.text(),
            "service": self.mostly(
                self.pick(["Médecine", "médecine", "Chirurgie"]), ""
            ),
            "providerOrganisation": self.mostly(self.pick(["Nord", "Sud"])),
            "type": self.mostly({"libelle": label}),
            "sousType": self.mostly({"libelle": "Suivi"}),
            "phrases": self.some(self.sentence, 7),
            "texte": self.text(),
        }
        if source == "PMSI":
            row["actes"] = self.some(
                lambda: {
                    "uri": self.mostly(
                        self.pick(["ccam:731", "ccam:73"]), "ccam:ZZNL1", "ZZMK"
                    )
                },
                3,
            )
            row["diagnostics"] = self.some(
                lambda: {
                    "uri": self.mostly(f"cim10:{self.pick(_DIAGNOSES)}", "Z51.01", "")
                },
                5,
            )
        return row

    def reprocessed(self, row):
        other = self.document()
        retagged = [
            phrase and {**phrase, "tagSans": self.sentence()["tagSans"]}
            for phrase in row["phrases"] or []
        ]
        edits = [
            {},
            {"phrases": retagged},
            {"titre": other["titre"]},
            {"diagnostics": []},
            {"ipp": other["ipp"]},
        ]
        return {**row, **self.pick(edits)}

    def change(self, seq):
        doc_json = json.dumps({**self.document(), "unknown": 1})
        payload = self.mostly(
            doc_json,
            doc_json[:-9],
            doc_json + " x",
            f"[{doc_json}]",
            "",
            "null",
            '{"ID": "x"}',
        )
        store_id = 5 if self.random.random() < 0.2 else self.random.randint(1, 700)
        return change(
            seq,
            store_id,
            payload,
            self.mostly(self.pick(["index"] * 4 + ["delete"]), "INDEX"),
            seq * 7 % 300,
        )

    def delimited(self):
        columns = self.random.sample(
            ["patient_ipp", "code_visite", "entreele", "sortie", "diagcodes", "sortie"],
            5,
        )
        cells = [
            "007",
            " 1",
            "NA",
            "",
            '""',
            "2023-01-05",
            "2023-02-01T10",
            '",A1, A1,B"',
            '"say ""é""\nnow"',
        ]
        lines = [
            ",".join(self.random.choices(cells, k=self.pick([0, 3, 5, 5, 5, 7])))
            for _ in range(4)
        ]
        return "\n".join([",".join(columns), *lines])

    def file_pair(self, index):
        is_csv = index % 2
        name, text = (
            (f"d é/{index}.csv", self.delimited())
            if is_csv
            else (f"{index}.txt", self.text() or "")
        )
        if is_csv:
            edits = [
                text.replace("007", "7"),
                text.replace("NA", '"NA"'),
                text + "\n,,",
                text.replace("sortie", "Sortie"),
            ]
            edits += [text.partition("\n")[0], self.delimited()]
        else:
            edits = ["x" + text, text[2:], text.replace("e", "é", 2), self.text() or ""]
        for side, content in (
            ("expected", text),
            ("actual", self.pick([text, "", text.replace("\n", "\r\n"), *edits])),
        ):
            charset = self.mostly(
                self.pick(["utf-8", "UTF-8", "ISO-8859-1", None]), "cp1252"
            )
            if self.random.random() < 0.93:
                encoded = content.encode(charset or "utf-8", "replace")
                yield f"{side}/{name}", charset, (
                    encoded if self.random.random() < 0.95 else b"\xff\xfe"
                )


def generate_dirty_tables(seed):
    gen = _DirtyDataGenerator(seed)
    docs = numbered(gen.document() for _ in range(600))
    reprocessed_docs = [
        gen.reprocessed(row)
        for row in docs
        if row["ipp"] in ("000000000", "A1") and gen.random.random() < 0.9
    ]
    changes = [gen.change(seq) for seq in range(1, 200)]
    changes += changes[::5]
    gen.random.shuffle(changes)

    def make_citations():
        return {
            "documents": gen.some(lambda: gen.mostly(gen.pick(docs)["id"], "?"), 6),
            "ecartsExamen": [1],
        }

    def make_billing_row():
        ghm_code = gen.mostly(
            gen.pick(["05M091", "05M092", "05M093", "05M094", "28Z07Z"]), ""
        )
        return (
            gen.mostly(gen.stay_number(), ""),
            ghm_code,
            gen.mostly("Groupe", "GROUPE"),
            gen.mostly(gen.day()),
        )

    def make_patient_record(ipp):
        identity = gen.mostly({"sexe": gen.mostly("F"), "anneeNaissance": 1950})
        return {
            "ipp": ipp,
            "identite": identity,
            "tumeurs": gen.some(make_citations, 3),
            "suivi": gen.mostly(make_citations()),
        }

    return {
        "clinical_docs": docs,
        "clinical_docs_next": reprocessed_docs
        + [{"store_id": 1000 + n, **gen.document(), "ipp": "A1"} for n in range(10)],
        "doc_feed": changes,
        "patient_records": [
            make_patient_record(ipp)
            for ipp in sorted({gen.patient() or "lone" for _ in range(25)})
        ],
        "billing_rows": [make_billing_row() for _ in range(220)],
        "cohort_patients": [
            *(
                (gen.patient(), gen.mostly(gen.pick(["aulne", "cèdre"])))
                for _ in range(14)
            ),
            *((ipp, "dahlia") for ipp in ("000000000", "000000000", None)),
        ],
        "requested_docs": [
            (gen.mostly(gen.pick(docs)["id"], "cr_1"),) for _ in range(60)
        ],
        "report_files": [file for index in range(120) for file in gen.file_pair(index)],
        "keyword_codes": DICTIONARY,
        "keyword_rules": RULES,
        "term_synonyms": SYNONYMS,
    }
