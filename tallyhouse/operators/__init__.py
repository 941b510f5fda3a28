"""Generic DataFrame transformations, independent of domains such as sales or weather."""
