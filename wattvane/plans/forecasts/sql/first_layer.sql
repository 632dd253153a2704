-- The values of a file's first layer named $1.
list_filter(layers, lambda layer: layer.layer_name = $1)[1].cell_values
