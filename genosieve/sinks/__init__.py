"""Writers for reports and VCF files. They never overwrite output from a previous run."""
