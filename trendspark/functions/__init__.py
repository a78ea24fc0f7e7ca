"""Column expressions: timestamp parsing and UTC calendar fields, the language rule, exact measures."""
