"""Jobs grouped by domain. Each package's `queries` module runs them on a directory of input tables."""
