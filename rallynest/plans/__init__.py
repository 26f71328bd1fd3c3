"""End-to-end jobs. Each reads its inputs once and writes all its reports under one output directory."""
