from flowatlas.cli import main

main()
