"""Column expressions that use only built-in Spark functions and run inside the JVM.

Expressions applied to every column during a load are built as SQL strings. Each Column API
operation is a call to the JVM, which adds up to many seconds for tables with hundreds of columns.
"""
