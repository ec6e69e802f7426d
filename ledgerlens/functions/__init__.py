"""Column-expression helpers and plain-SQL restatements."""
