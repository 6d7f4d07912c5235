WITH raw AS {{landed_lines}} FROM {{keyed_lines}}
