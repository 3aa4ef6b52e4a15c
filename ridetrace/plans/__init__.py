"""Jobs that read input directories and write output directories, each exposed as a CLI command."""
