"""Genetic variant annotation and filtering on Spark.

`filter_variants` filters DataFrames, while `write_all_gene_reports` and `write_gene_list_reports` run it end to end
from VCF files to reports. `genosieve.plans` provides predefined analyses over a directory of tables.
"""

import sys

from pyspark import cloudpickle

from genosieve.errors import InputError, SettingsError
from genosieve.jobs.vcf_reports import write_all_gene_reports, write_gene_list_reports
from genosieve.operators.filtering import filter_variants, report_layout
from genosieve.settings import FilterSettings
from genosieve.sources.annotations import AnnotationPaths, AnnotationSources
from genosieve.sources.gene_lists import read_gene_list
from genosieve.sources.vcf_files import read_vcf

__all__ = [
    "AnnotationPaths",
    "AnnotationSources",
    "FilterSettings",
    "InputError",
    "SettingsError",
    "filter_variants",
    "read_gene_list",
    "read_vcf",
    "report_layout",
    "write_all_gene_reports",
    "write_gene_list_reports",
]

# Pickle the few functions that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
