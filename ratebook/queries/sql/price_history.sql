SELECT * FROM numbered_versions
