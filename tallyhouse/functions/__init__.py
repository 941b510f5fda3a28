"""Column functions for parsing CSV, HTML, XML and typed values, exact decimal arithmetic, and calendar months."""
