SELECT 0.0001::DOUBLE AS maf, 0.5::DOUBLE AS dpc_l, 1::DOUBLE AS dpc_u, 0.2::DOUBLE AS aaf
