"""Operations for preparing training text: filtering, de-duplication, mixing, formatting and encoding.

Every operator takes and returns DataFrames; the rest of the library does not
depend on this subpackage.
"""
