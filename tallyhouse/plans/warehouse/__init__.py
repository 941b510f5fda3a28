"""The sales star schema: six dimensions, a nested fact table and a denormalized wide table.

Table and column names are in Spanish, matching what the warehouse's users query.
"""
