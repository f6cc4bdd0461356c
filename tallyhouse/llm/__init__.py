"""Text preprocessing for language model training.

Every operator takes DataFrames and the names of its input columns. It reads no other columns, so
their names and null values cannot affect it. Reporting operators return the id and their own output
columns; operators that filter or transform rows preserve the input columns exactly. Inputs may
contain duplicate rows and null or non-unique ids, and an empty input produces an empty result.

``queries`` applies each operator to a folder of tables. Nothing else in the library imports this
package.
"""
