{{merged_increments}}
