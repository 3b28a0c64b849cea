"""DataFrame operators that Spark lacks, or whose naive implementation would suffer from data skew on hot keys."""
