"""Generate a small edge-case dataset: nulls at every nesting level, NaN, ties, duplicates and cycles.

All samples, genes, diseases and malformed VCF lines are synthetic test data.
"""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
FLAG = pa.bool_()
TEXTS = pa.list_(TEXT)
INTS = pa.list_(INT)
INSTANT = pa.timestamp("us", "UTC")

_VARIANT_FIELDS = dict(chromosome=TEXT, start=LONG, reference=TEXT, alternate=TEXT)
_GENOTYPE_FIELDS = dict(
    sample_id=TEXT,
    calls=INTS,
    phased=FLAG,
    allele_depths=INTS,
    depth=INT,
    genotype_quality=INT,
)
_CLINVAR_FIELDS = dict(
    _VARIANT_FIELDS, name=TEXT, clin_sig=TEXTS, conditions=TEXTS, geneinfo=TEXT
)
_HGMD_FIELDS = dict(
    _VARIANT_FIELDS, id=TEXT, variant_class=TEXT, phen=TEXT, symbol=TEXT
)
TABLE_SCHEMAS = {
    "vcf_records": dict(
        file_id=LONG,
        contig_name=TEXT,
        start=LONG,
        reference_allele=TEXT,
        alternate_alleles=TEXTS,
    )
    | dict(
        qual=DOUBLE,
        filters=TEXTS,
        split_from_multi_allelic=FLAG,
        info_gnomad_3_1_1_af=pa.list_(DOUBLE),
    )
    | dict(info_topmed_af=DOUBLE, genotypes=pa.list_(pa.struct(_GENOTYPE_FIELDS))),
    "vcf_lines": dict(file_id=LONG, line_no=LONG, line=TEXT),
    "vcf_files": dict(
        file_id=LONG, file_name=TEXT, biospecimen_id=TEXT, assay=TEXT, caller=TEXT
    )
    | dict(called_at=INSTANT, received_at=INSTANT),
    "biospecimens": dict(
        biospecimen_id=TEXT,
        study_id=TEXT,
        family_id=LONG,
        father_id=TEXT,
        mother_id=TEXT,
    )
    | dict(sex=TEXT, affected=FLAG, ancestry=TEXT),
    "consequences": dict(
        _VARIANT_FIELDS,
        consequence=TEXT,
        vep_impact=TEXT,
        symbol=TEXT,
        ensembl_gene_id=TEXT,
    )
    | dict(
        ensembl_transcript_id=TEXT,
        refseq_mrna_id=TEXT,
        hgvsc=TEXT,
        hgvsp=TEXT,
        original_canonical=FLAG,
    ),
    "dbnsfp": dict(
        _VARIANT_FIELDS,
        damage_pred_count=TEXT,
        twinsuk_af=DOUBLE,
        alspac_af=DOUBLE,
        uk10k_af=DOUBLE,
    )
    | dict(
        sift_score=DOUBLE, polyphen_score=DOUBLE, cadd_phred=DOUBLE, gerp_score=DOUBLE
    ),
    "clinvar": _CLINVAR_FIELDS,
    "clinvar_changes": dict(
        change_id=LONG, changed_at=INSTANT, published_at=INSTANT, change_type=TEXT
    )
    | _CLINVAR_FIELDS,
    "hgmd": _HGMD_FIELDS,
    "hgmd_previous": _HGMD_FIELDS,
    "genes": dict(
        ensembl_gene_id=TEXT,
        symbol=TEXT,
        chromosome=TEXT,
        gene_start=LONG,
        gene_end=LONG,
    ),
    "gene_lists": dict(list_name=TEXT, line_no=LONG, value=TEXT),
    "gene_inheritance": dict(
        ensembl_gene_id=TEXT, inheritance=TEXTS, lof_intolerance=DOUBLE
    ),
}

CONTIGS = {
    "1": ["chr1", "1", "CHR1"],
    "2": ["chr2"],
    "10": ["chr10"],
    "01": ["chr01"],
    "X": ["chrX"],
    "x": ["Chrx"],
    "M": ["chrM"],
    "MT": ["MT"],
    "": ["chrVIR"],
    "900112v1": ["chrUn_ZQ900112v1"],
}
POSITIONS = [
    1,
    500,
    1500,
    2500,
    2501,
    131_071,
    131_072,
    261_500,
    262_143,
    262_144,
    262_500,
    900_000,
    5_000_000,
]
EDGE_CASE_POSITIONS = [
    "0",
    "-5",
    "+5",
    " 5",
    "1e3",
    "",
    "2147483647",
    "2147483648",
    "٣",
]
ALLELES = [
    tuple(change.split(">"))
    for change in ("A>G", "A>C", "C>T", "c>t", "AT>A", "G>GTT", "A>*", "N>A", "T>T")
]
SYMBOLS = ["GENA", "GENB", "GENC", "Gena", "GEND", "GÉNE", "", None]
FREQUENCIES = [
    None,
    None,
    0.0,
    0.00001,
    0.00002,
    0.00005,
    0.0001,
    0.0009,
    0.001,
    0.01,
    0.3,
    -1.0,
    math.nan,
]
DEPTHS = (
    [[10, 10]] * 6
    + [[20, 0]] * 5
    + [[0, 30]] * 2
    + [[8, 2], [2, 8], [7, 3], [3, 7], [9, 1], [95, 5], [50, 6]]
)
EDGE_CASE_DEPTHS = [
    [0, 0],
    [5],
    [],
    None,
    [None, 4],
    [6, None],
    [3, 3],
    [9, 0],
    [-4, 4],
    [5, 7, 9],
    [5, None, 9, 2],
]
MAX_INT_DEPTHS = [2**31 - 1, 2**31 - 1]
CALLS = [[0, 1]] * 4 + [
    [1, 1],
    [0, 0],
    [1, 0],
    [-1, -1],
    [0],
    [1],
    [],
    None,
    [0, None],
    [1, 2],
    [1, 1, 1],
    [None, 1],
]
SIGNIFICANCES = [["Pathogenic"]] * 3 + [
    *(
        ["Likely_pathogenic", None],
        ["Benign"],
        ["Pathogenic", "Likely_benign"],
        ["Benign/Likely_benign"],
        [],
    ),
    *(
        ["Pathogenic/Likely_pathogenic"],
        ["pathogenic"],
        [None],
        None,
        ["other/LIKELY_PATHOGENIC"],
        [" Pathogenic"],
    ),
]
DISEASES = [
    "Ataxia, early",
    " ataxia, EARLY ? ?",
    'Ödem ("mild")',
    "tab\tand\\slash",
    "Not provided",
    "",
    "?",
    None,
]
PROTEIN_CHANGES = ["p.Ala41Thr", "p.Ala41Gly", "p.Ala41Ter", "p.Ala410Thr", "p.Gly7Arg"]
PROTEIN_CHANGES += ["p.Ala41=", "p.Ala41Thrfs", None]
FREQUENCY_LINE = (
    '##INFO=<ID=gnomad_3_1_1_AF,Number=A,Type=Float,Description="Frequency">'
)
OTHER_HEADER_LINES = [
    '##INFO=<ID=LCR,Number=0,Type=Flag,Description="Repeat">',
    '##INFO=<ID=NOTE,Description="was ,Number=1,Type=Integer">',
    "##INFO=<ID=NOTE,Type=Float,Number=1>",
    "##FORMAT=<ID=AD,Number=R,Type=Integer",
    "##FORMAT=<ID=DP,Number=1,Type=Integer>",
    "##FORMAT=<ID=,Number=,Type=integer>",
    "##FORMAT=<ID=NOTE>",
    "##INFO=<ID=gnomad_3_1_1_AF_popmax,Number=1,Type=Float>",
    "# a comment",
]
INFOS = [
    *(".", "", "AF=0.5"),
    *(
        "gnomad_3_1_1_AF=0.2",
        "gnomad_3_1_1_AF=1e-05,0.4",
        "gnomad_3_1_1_AF=.",
        "gnomad_3_1_1_AF=NaN",
    ),
    *(
        "gnomad_3_1_1_AF_popmax=0.5;gnomad_3_1_1_AF=.00002",
        "gnomad_3_1_1_AF=0;gnomad_3_1_1_AF=1",
        "gnomad_3_1_1_AF=1d",
    ),
    *(
        "gnomad_3_1_1_AF;gnomad_3_1_1_AF=1",
        "x_gnomad_3_1_1_AF=0.5",
        "OLD_MULTIALLELIC",
        "A=1;OLD_MULTIALLELIC=1:2:A/C",
    ),
    *(
        "NOTE=OLD_MULTIALLELIC",
        "OLD_MULTIALLELIC_X=1",
        "gnomad_3_1_1_AF=inf",
        "NOTE=" + "é" * 3000,
    ),
]
SAMPLE_VALUES = {
    "GT": [
        "0/1",
        "0/1",
        "1|1",
        "0/0",
        "./.",
        ".",
        "1",
        ".|1",
        "0/x",
        "1/1/1",
        "",
        "0/1.5",
    ],
    "AD": [
        "10,10",
        "10,10",
        "0,30",
        "20,0",
        "8,2",
        ".",
        "5,.",
        "0,0",
        "7",
        "3.0,4",
        ".,.",
        "99999999999,1",
    ],
    "DP": ["20", "31", ".", "x", "2.5"],
    "GQ": ["99", "."],
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in `TABLE_SCHEMAS` as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write randomly generated edge-case tables, deterministic for a given `seed`."""
    generator = _TableGenerator(seed)
    return write_tables(
        output_dir, {name: getattr(generator, name)() for name in TABLE_SCHEMAS}
    )


class _TableGenerator:
    """Generates rows with one method per table. All share a small pool of variants and samples so join keys overlap."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        chromosomes = ["1", "1", "1", "2", "2", "X", *CONTIGS]
        self.variants = [
            (self.pick(chromosomes), self.pick(POSITIONS), *self.pick(ALLELES))
            for _ in range(150)
        ]
        self.people = [f"S{i:02d}" for i in range(24)] + ["s/ü"]
        fathers = [*self.people, None]
        mothers = [*self.people, "gone"]
        self.parents = {
            child: (self.pick(fathers), self.pick(mothers)) for child in self.people
        }
        self.owners = {
            file_id: self.pick([*self.people, "stranger", None])
            for file_id in range(1, 61)
        }
        self.mutations = [self._mutation() for _ in range(40)]

    def vcf_records(self) -> list[tuple]:
        record_counts = {
            file_id: self.pick([1, 5, 40, 40, 50, 60, 200]) for file_id in range(1, 45)
        }
        records = [
            self._record(file_id)
            for file_id, count in record_counts.items()
            for _ in range(count)
        ]
        return self._with_repeats(records) + self._homozygous_stretches()

    def vcf_lines(self) -> list[tuple]:
        return [
            (file_id, *line)
            for file_id in range(45, 61)
            for line in enumerate(self._text(file_id), start=1)
        ]

    def vcf_files(self) -> list[tuple]:
        rows = []
        for file_id, sample_id in self.owners.items():
            biospecimen_id = self.pick([sample_id] * 8 + [None, "S00"])
            called_at = self._instant()
            received_at = called_at + datetime.timedelta(
                hours=self.pick([1, 48, 48.0000001, 300])
            )
            assay_and_caller = (
                self.pick(["panel"] * 4 + ["exome", "unknown", None]),
                self.pick(["call-1", "call-2", None]),
            )
            if file_id % 19:
                rows.append(
                    (
                        file_id,
                        "same.vcf",
                        biospecimen_id,
                        *assay_and_caller,
                        called_at,
                        received_at,
                    )
                )
        return rows

    def biospecimens(self) -> list[tuple]:
        return [
            (
                sample_id,
                self.pick(["ST_VORNEL", "ST_KASPIT", "st_vornel", "unknown", None]),
                self.pick([*range(7), None]),
            )
            + self.parents[sample_id]
            + (
                self.pick(["male", "female", "Male", None]),
                self.pick([True, True, False, False, None]),
            )
            + (self.pick(["north", "south", None]),)
            for sample_id in self.people
        ]

    def consequences(self) -> list[tuple]:
        impacts = ["HIGH", "HIGH", "MODERATE", "LOW", "MODIFIER", "high", None]
        return self._with_repeats(
            [
                (
                    *self._variant(),
                    "missense&splice",
                    self.pick(impacts),
                    self.pick(SYMBOLS),
                    "ENSG1",
                )
                + (
                    self.pick(["ENST1", "ENST2", "ENST3", None]),
                    None,
                    "c.1A>G",
                    self.pick(PROTEIN_CHANGES),
                )
                + (self.pick([True, True, True, False, None]),)
                for _ in range(320)
            ]
        )

    def dbnsfp(self) -> list[tuple]:
        pred_counts = [
            "5_10",
            "8_10",
            "9_10",
            "3_10",
            "1_10",
            "7_10",
            "4_4",
            "9_6",
            "0_0",
            "3_0",
            "7",
            "n_12",
            "._.",
            "",
        ]
        pred_counts += [None, "NaN_4", "6_8_1", "1.5_2"]
        return self._with_repeats(
            [
                (
                    *self.pick(self.variants),
                    self.pick(pred_counts),
                    *(self.pick(FREQUENCIES) for _ in range(3)),
                )
                + tuple(
                    self.pick([None, math.nan, math.inf, 0.0, 0.4, 1.0, 30.0])
                    for _ in range(4)
                )
                for _ in range(130)
            ]
        )

    def clinvar(self) -> list[tuple]:
        return self._with_repeats([self._assertion() for _ in range(90)])

    def clinvar_changes(self) -> list[tuple]:
        rows = []
        for change_id in self.random.sample(range(1000), 120):
            change_type = self.pick(
                ["upsert"] * 5 + ["delete", "delete", "UPSERT", "merge"]
            )
            changed_at = self._instant()
            published_at = changed_at + datetime.timedelta(
                days=self.pick([0, 0, 0, 40])
            )
            rows.append(
                (change_id, changed_at, published_at, change_type, *self._assertion())
            )
        return self._with_repeats(rows)

    def hgmd(self) -> list[tuple]:
        return self._with_repeats(self.mutations[8:])

    def hgmd_previous(self) -> list[tuple]:
        modified_rows = [
            (*row[:5], "DM?", "other wording", row[7]) for row in self.mutations[28:32]
        ]
        return self._with_repeats(self.mutations[:28] + modified_rows)

    def genes(self) -> list[tuple]:
        loci = [
            (
                self.pick(["1", "1", "2", "X", "M"]),
                self.pick(POSITIONS),
                self.pick(POSITIONS),
            )
            for _ in range(40)
        ]
        return [
            (f"ENSG{i}", self.pick(SYMBOLS), *locus) for i, locus in enumerate(loci)
        ]

    def gene_lists(self) -> list[tuple]:
        lines_by_list = {
            "cardiac": [
                "gene symbol",
                "GENA\N{NO-BREAK SPACE}",
                "GENB",
                "GENC ",
                "",
                "GENB",
                "gend",
                " \t",
                "GENA",
            ],
            "neural": ["GEN\N{NO-BREAK SPACE}C", "GENB\n", "\tgena", "géne", "gÉne"],
            "draft": ["to do"],
        }
        return [
            (name, *entry)
            for name, lines in lines_by_list.items()
            for entry in enumerate(lines, start=1)
        ]

    def gene_inheritance(self) -> list[tuple]:
        return [
            ("ENSG1", [None, "Dominant", "recessive", "recessive"], math.nan),
            ("ENSG2", None, None),
        ]

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def _instant(self) -> datetime.datetime:
        offset = datetime.timedelta(
            days=self.pick([0, 0, 1, 30, 31]), minutes=self.pick([0, 0, 3, 700, 1439])
        )
        return datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc) + offset

    def _variant(self) -> tuple:
        *site, alternate = self.pick(self.variants)
        return (*site, self.pick([alternate] * 20 + [None]))

    def _assertion(self) -> tuple:
        name = self.pick([*(f"A{i}" for i in range(60)), None, None, None])
        conditions = self.pick(
            [None, [], self.random.sample(DISEASES, 3), self.random.sample(DISEASES, 1)]
        )
        geneinfo = self.pick(
            [
                "GENA:1",
                "GENB:2|GENA:1",
                "GENC:3|GENB:2:x|GENC:3",
                "GEND",
                ":7|GENA",
                "",
                None,
            ]
        )
        return (*self._variant(), name, self.pick(SIGNIFICANCES), conditions, geneinfo)

    def _mutation(self) -> tuple:
        variant = tuple(self.pick([field] * 25 + [None]) for field in self._variant())
        mutation_id = self.pick([*(f"H{i}" for i in range(30)), "A1", None, None])
        variant_class = self.pick(["DM", "DM", "DM?", "dm", "DFP", None])
        return (
            *variant,
            mutation_id,
            variant_class,
            self.pick(DISEASES),
            self.pick(SYMBOLS),
        )

    def _genotype(self, sample_id: str | None) -> dict | None:
        allele_depths = self.pick([*DEPTHS * 3, *EDGE_CASE_DEPTHS, MAX_INT_DEPTHS])
        calls = self.pick(CALLS)
        depth = self.pick([None, -1, 0, 20, 21, 35, 90])
        values = (
            sample_id,
            calls,
            False,
            allele_depths,
            depth,
            self.pick([None, 5, 99]),
        )
        return self.pick([dict(zip(_GENOTYPE_FIELDS, values))] * 40 + [None])

    def _record(self, file_id: int) -> tuple:
        chromosome, start, reference, alternate = self.pick(self.variants)
        alternates = self.pick(
            [[alternate]] * 14
            + [[], None, [None], ["C", alternate], [alternate, None, "*", "TT"]]
        )
        if alternates and len(alternates) > 1 and start > 2:
            prefix = self.pick(["", "", "GA"])
            suffix = self.pick(["", "C", "TTT"])
            reference = prefix + reference + suffix
            start = start - len(prefix)
            alternates = [allele and prefix + allele + suffix for allele in alternates]
        first_sample_id = self.owners[file_id]
        relatives = [
            *self.random.sample(self.parents.get(first_sample_id, ("a", "b")), 2),
            self.pick(self.people),
        ]
        genotypes = [
            self._genotype(sample_id)
            for sample_id in [first_sample_id, *relatives[: file_id % 4]]
        ]
        frequencies = self.pick(
            [[self.pick(FREQUENCIES) for _ in alternates or ()]] * 6 + [None, [], [0.0]]
        )
        return (
            *(
                file_id,
                self.pick(CONTIGS[chromosome]),
                start - 1,
                reference,
                alternates,
            ),
            self.pick([None, math.nan, math.inf, -5.0, 3.0, 800.0]),
            self.pick(
                [["PASS"]] * 4 + [["LowQual"], ["PASS", "LowQual"], [], None, [None]]
            ),
            self.pick([False] * 14 + [True, None]),
            *(
                frequencies,
                self.pick(FREQUENCIES),
                self.pick([genotypes] * 40 + [None, []]),
            ),
        )

    def _homozygous_stretches(self) -> list[tuple]:
        """Generate a run of homozygosity on chromosome 3 for one sample, plus one conflicting heterozygous call."""
        site_depths = [(start, [0, 30]) for start in POSITIONS] + [(2500, [15, 15])]
        genotypes = [
            (start, dict(zip(_GENOTYPE_FIELDS, ("S00", [1, 1], False, ad, 30, 99))))
            for start, ad in site_depths
        ]
        return [
            (44, "chr3", start, "A", ["G"], 50.0, ["PASS"], False, [0.3], 0.3, [gt])
            for start, gt in genotypes
        ]

    def _text(self, file_id: int) -> list[str]:
        samples = [self.owners[file_id] or "", "father", "mother"][
            : (1, 3, 1, 1, 0)[file_id % 5]
        ]
        columns = (
            "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT".split()[
                : 9 if samples or file_id % 2 else 8
            ]
            + samples
        )
        header = ["##fileformat=VCFv4.2", *self.random.choices(OTHER_HEADER_LINES, k=8)]
        header += [FREQUENCY_LINE] * (file_id != 46) + ["\t".join(columns)] * (
            file_id != 47
        )
        body = [
            self._data_line(len(columns)) for _ in range(0 if file_id == 48 else 70)
        ]
        trailing_header = ["#CHROM\tPOS\tsecond header"] * (file_id == 50)
        return [
            line + "\r" * (file_id % 3 == 0)
            for line in header + self._with_repeats(body) + trailing_header
        ]

    def _data_line(self, width: int) -> str:
        chromosome, start, reference, alternate = self.pick(self.variants)
        keys = self.pick(
            [["GT", "AD", "DP", "GQ"]] * 4
            + [["DP", "GT", "GQ", "AD"], ["GT"], ["AD", "AD", "GT"]]
        )
        fields = [
            self.pick(CONTIGS[chromosome]),
            self.pick([str(start)] * 40 + [f"00{start}", *EDGE_CASE_POSITIONS]),
            ".",
            self.pick([reference] * 30 + ["", ".", "AR"]),
            self.pick([alternate] * 12 + [".", f"{alternate},C", ""]),
            self.pick(["50", "12.5", ".", "nan", "1e2", "5f", ""]),
            self.pick(["PASS", "PASS", ".", "q10;s50", 'say "no"']),
            self.pick(INFOS),
            ":".join(keys),
            *(
                ":".join(
                    self.pick(SAMPLE_VALUES[key])
                    for key in keys[: self.pick([4, 4, 4, 2, 1])]
                )
                for _ in range(4)
            ),
        ]
        line = "\t".join(fields[:width])
        return self.pick(
            [line] * 25
            + ["", " ", line + "\t", "\t".join(fields[:5]), " ".join(fields[:width])]
        )
